"""The corpus pipeline stage by stage, with odd rows among the documents."""

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import jobs, secret_scan
from quarry.llm.shared import tokenizer_text
from tests.conftest import data_root

KEY = "q7RzT2mXw9LkB4vNc8Yd"  # made up


@pytest.fixture(scope="module")
def docs(spark):
    """Real documents, null and empty ones, repeated texts, and columns that stages use as well."""
    base = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    text = base.where("n_chars > 400 AND lang = 'en'").orderBy("doc_id").first().text
    odd = [(900_001, None, None, None, None), (900_002, "", "en", "s", 0), (900_003, text, None, "s", 1),
           (900_004, text + f" password={KEY}", "en", None, 1), (900_005, " \n\t ", "xx", "s", 4)]
    return (base.unionByName(spark.createDataFrame(odd, base.schema))
            .withColumn("id", F.lit("x")).withColumn("secret_spans", F.lit(1)).withColumn("rank", F.lit(2)))


def test_stages_hand_on_whole_documents(spark, docs):
    before = {r.doc_id: r for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, "").collect(), docs.schema)
        rows = {r.doc_id: r for r in kept.collect()}
        assert kept.columns == docs.columns and kept.count() == len(rows), name
        assert set(rows) <= set(before) and len(rows) > len(before) / 3, name
        assert all(r.id == "x" and r.secret_spans == 1 for r in rows.values())
        assert not {900_001, 900_002, 900_005} & set(rows)     # no language can be told
        before = rows
    assert len({900_003, 900_004} & set(before)) <= 1          # near copies of one document
    assert not any(KEY in r.text for r in before.values())
    name, stage = corpus_pipeline.STAGES[-1]
    pieces = stage(spark, kept, "").collect()
    assert {p.doc_id for p in pieces} == set(before)


def test_stages_take_odd_and_no_documents(spark, docs):
    for rows in (docs.where("doc_id > 900000"), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            found = stage(spark, rows, "")
            ids = {r.doc_id for r in found.collect()}
            assert ids <= {r.doc_id for r in rows.collect()}, name
            if name in ("secrets", "packing"):
                assert len(ids) == rows.count()
        assert corpus_pipeline.known_language(spark, rows.limit(0), "").count() == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{path}/documents.parquet")
    spark.range(0, 200).selectExpr("id AS doc_id", "0 AS quality", "int(id % 9 = 0) AS toxic").write.parquet(
        f"{path}/labels.parquet")
    return path


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def test_predictions_of_every_document(spark, folder, docs):
    ids = sorted(r.doc_id for r in docs.collect())
    languages = jobs.document_languages(spark, folder).collect()
    toxicity = jobs.document_toxicity(spark, folder).collect()
    for rows in (languages, toxicity):
        assert sorted(r.doc_id for r in rows) == ids
        assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in languages if r.lang_pred == "und"} >= {900_001, 900_002, 900_005}
    assert all(r.predicted == int(r.score >= 0.7) for r in toxicity)


def test_known_secrets_by_plain_patterns(spark, folder, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in jobs.secret_spans(spark, folder).collect():
        spans = []
        for rank, (kind, pattern, group, least) in enumerate(secret_scan.KNOWN):
            found = [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, texts[row.doc_id])
                     if len(m[group]) >= least]
            assert row[f"n_{kind}"] == len(found)
            spans += found
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()


def test_digests_of_tokens(spark, folder, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    plain = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json"))
    for row in jobs.encoded_documents(spark, folder).collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()
    plain = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    for row in jobs.packed_sequences(spark, folder).collect():
        ids = [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        piece = np.array(ids[row.start:row.start + row.length], "<u4").tobytes()
        assert row.ids_crc32 == crc32(piece) and row.offset + row.length <= 1024
