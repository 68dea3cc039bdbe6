SELECT phone_number, phone_type, in_out, rec_local, duration, rec_date, rec_time, roaming, amount,
       in_network, is_promo, toll_free, bytes, call_type
FROM call_details
