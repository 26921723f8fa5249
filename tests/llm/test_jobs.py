"""Tests for the corpus jobs and pipeline on sample, synthetic and empty tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tarnhouse.cli import main
from tarnhouse.llm import jobs
from tarnhouse.llm.tokenization import read_model
from tarnhouse.plans.catalog import get_reference_sql
from tarnhouse.session import run_concurrently
from tests.llm.support import generate_prose
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import assert_rows, data_folder, query_tables, read_raw, write_raw

RAW_DIR = str(data_folder("sf0.001"))


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.embedding_duplicates, jobs.url_verdicts]
)
def test_jobs_match_reference_sql(spark, job):
    data_dir = data_folder("sf0.01")
    assert_rows(
        job(spark, str(data_dir)), query_tables(data_dir, get_reference_sql(job))
    )


def test_repeated_passages_match_brute_force_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_raw(RAW_DIR, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 200), strict=True
        )
    ]
    assert_rows(jobs.repeated_passages(spark, RAW_DIR), expected)


def test_cli_saves_shard_manifest(spark, tmp_path):
    args = [
        "shard_manifest",
        RAW_DIR,
        "--shards",
        "4",
        "--show",
        "0",
        "--save-to",
        str(tmp_path / "manifest"),
    ]
    assert main(args, jobs.CORPUS_JOBS) == 0
    manifest = pq.read_table(tmp_path / "manifest")
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_raw(RAW_DIR, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(manifest.select(["doc_id", "size", "text_crc32"]), expected)
    assert Counter(manifest["shard"].to_pylist()) == dict.fromkeys(
        range(4), len(texts) // 4
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for table in ("documents", "labels", "embeddings", "pages"):
        write_raw(tmp_path, table, [])
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("repo", "path", "text"), pa.string()),
    }
    pq.write_table(pa.schema(columns).empty_table(), tmp_path / "files.parquet")
    all_jobs = [corpus_pipeline.run, *jobs.CORPUS_JOBS]
    assert set(
        run_concurrently(
            spark, lambda job: job(spark, str(tmp_path)).toArrow().num_rows, all_jobs
        )
    ) == {0}


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_prose(60, "passage")
    expected_texts = {
        1: generate_prose(100, 1),
        2: generate_prose(100, 2) + "2",
        3: generate_prose(100, 3) + "3",
        None: generate_prose(100, 4),
    }
    expected_texts |= {doc_id: generate_prose(100, doc_id) for doc_id in (5, 6, 7)}
    input_texts = expected_texts | {
        2: expected_texts[2] + passage,
        3: expected_texts[3] + passage,
        10: expected_texts[1] + " More.",
        11: "Too short.",
        12: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "source": "a" if doc_id in (1, 2) else None}
        for doc_id, text in input_texts.items()
    ]
    write_raw(tmp_path, "labels", [])
    result = corpus_pipeline.run(
        spark, write_raw(tmp_path, "documents", [*rows, rows[0]])
    ).collect()
    tokenizer = SentencePieceProcessor(model_proto=read_model(spark))
    assert all(
        tokenizer.decode(row.token_ids) == expected_texts[row.doc_id] and row.round_trip
        for row in result
    )
    assert all(row.n_chars == len(expected_texts[row.doc_id]) for row in result)
    # Seven equal-sized documents remain, and the word budget is split 5:2 between the two sources.
    assert Counter(row.source for row in result) == {"a": 5, None: 2}
