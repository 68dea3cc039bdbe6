SELECT phone_number, rec_date, rec_time, amount FROM call_details
