"""Test streaming Viterbi tokenization for SentencePiece parity, optimal segmentation and round-trip decoding."""

import random
import struct
import tracemalloc
from itertools import cycle, islice, product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tarnhouse.llm import pieces
from tarnhouse.llm.pieces import PieceModel
from tarnhouse.llm.tokenization import detokenize, read_model, tokenize
from tests.llm.support import assert_columns_preserved, documents, generate_prose
from tests.support import assert_rows, data_folder, read_raw

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "a",
    "th",
    "ing",
    "=",
    "-",
    ".",
    "\n",
    "\t",
    "\0",
    "é",
    "梦",
    "🫠",
    "<s>",
    "12",
    "_",
]


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return read_model(spark)


@pytest.fixture(scope="module")
def both(model) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(model), SentencePieceProcessor(model_proto=model)


def build_unigram_model(
    scores: dict[str, float], squeeze_spaces: bool = False
) -> bytes:
    """Serialize a synthetic unigram model in the SentencePiece protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([3 << 3, piece_type]),
        )

    encoded_pieces = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )
    return (
        encoded_pieces
        + encode_field(2, bytes([3 << 3, 1]))
        + encode_field(3, bytes([3 << 3, 1, 4 << 3, squeeze_spaces]))
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)
    | st.text().filter(lambda text: "▁" not in text)
)
def test_bpe_ids_match_sentencepiece(both, text):
    tokenizer, reference = both
    assert tokenizer.encode(text).tolist() == reference.encode(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_cache_eviction_does_not_change_ids(model, both, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED", 50)
    texts = [row["text"] for row in read_raw(data_folder("sf0.001"), "documents")[:20]]
    assert [ids.tolist() for ids in map(PieceModel(model).encode, texts)] == both[
        1
    ].encode(texts)


def test_word_cache_has_low_memory_overhead():
    tokenizer = PieceModel(
        build_unigram_model(
            {"▁": -1, "▁a": -1}
            | {"".join(pair): -1 for pair in product("abcd", repeat=2)}
        )
    )
    words = ["aaaaa" + "".join(suffix) for suffix in product("abcd", repeat=7)]
    tokenizer.encode(" ".join(words[:256]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        tokenizer.encode(" ".join(words))
        allocated_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert len(set(tokenizer._word_ids)) == len(words)
    assert allocated_bytes < 80 * len(words)


def test_word_cache_respects_byte_limit(model, both, monkeypatch):
    monkeypatch.setattr(pieces, "_WORD_BYTES", 4000)
    tokenizer = PieceModel(model)
    for text in (generate_prose(40, seed) for seed in range(100)):
        assert tokenizer.encode(text).tolist() == both[1].encode(text)
        assert len("".join(tokenizer._word_ids).encode()) <= 4000


@pytest.mark.parametrize("squeeze_spaces", [False, True])
def test_unigram_ids_match_sentencepiece(squeeze_spaces):
    rng = random.Random(0)
    vocab = [
        *"ab▁",
        *rng.sample(
            [
                "".join(text)
                for size in (2, 3, 4)
                for text in product("ab▁", repeat=size)
            ],
            40,
        ),
    ]
    model_proto = build_unigram_model(
        {text: -rng.randrange(1024, 8192) / 1024 for text in vocab}, squeeze_spaces
    )
    tokenizer = PieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = ["".join(rng.choices("aabb  ?", k=size)) for size in range(300)]
    assert [tokenizer.encode(text).tolist() for text in texts] == reference.encode(
        texts
    )


def test_viterbi_prefers_best_path_over_greedy_longest_match():
    tokenizer = PieceModel(
        build_unigram_model(
            {"▁": -1, "a": -1, "b": -9, "c": -9, "d": -9, "abc": -2, "bcd": -2}
        )
    )
    assert tokenizer.encode("abcd").tolist() == [1, 2, 7]


def test_stream_yields_ids_from_infinite_input_with_bounded_lookahead(both):
    tokenizer, reference = both
    consumed = []
    infinite_text = (
        consumed.append(character) or character
        for character in cycle(" neverendingwordwithoutanyspace")
    )
    ids = list(islice(tokenizer.stream(infinite_text), 500))
    assert ids == reference.encode("".join(consumed)[1:] + "never")[:500]
    assert len(consumed) - len(tokenizer.decode(ids)) <= 3 * tokenizer.longest_piece


@pytest.mark.parametrize("length", [1, 5, 6, 31, 40])
def test_uncached_words_of_any_length_commit_where_paths_converge(
    model, both, monkeypatch, length
):
    convergence_points = []
    original_meeting_point = pieces._meeting_point

    def meeting_point_spy(*args):
        convergence_points.append(original_meeting_point(*args))
        return convergence_points[-1]

    monkeypatch.setattr(pieces, "_meeting_point", meeting_point_spy)
    word = "".join(islice(cycle("kalomiren"), length))
    assert PieceModel(model).encode(word).tolist() == both[1].encode(word)
    assert convergence_points


def test_words_with_common_prefix_reuse_first_commit(model, both, monkeypatch):
    meeting_point_spy = Mock(wraps=pieces._meeting_point)
    monkeypatch.setattr(pieces, "_meeting_point", meeting_point_spy)
    text = " ".join(
        "inter" + "".join(suffix)
        for suffix in product(["an", "es", "on", "it"], repeat=3)
    )
    assert PieceModel(model).encode(text).tolist() == both[1].encode(text)
    assert meeting_point_spy.call_count == 1


def test_word_is_cached_once_regardless_of_adjacent_digits_and_newlines(model, both):
    tokenizer = PieceModel(model)
    text = "".join(f"\nstation{number}" for number in range(1000))
    assert tokenizer.encode(text).tolist() == both[1].encode(text)
    assert set(tokenizer._word_ids) == {" ", "\n", "station", *"0123456789"}


@pytest.mark.parametrize("bytes_at_once", [1, 100, 10**6])
def test_batch_encoding_preserves_ids_per_text(model, monkeypatch, bytes_at_once):
    monkeypatch.setattr(pieces, "_BYTES_AT_ONCE", bytes_at_once)
    rng = random.Random(0)
    texts = [
        "",
        *(
            "".join(rng.choices([*FRAGMENTS, "\r\n", ";\r"], k=rng.randrange(8)))
            for _ in range(300)
        ),
        "",
    ]
    for model_proto in (
        model,
        build_unigram_model({"▁": -1, "▁▁": -1.5, "a": -1, "a▁": -1.25}),
    ):
        tokenizer, reference = PieceModel(model_proto), SentencePieceProcessor(
            model_proto=model_proto
        )
        assert [
            ids.tolist() for ids in tokenizer.encode_all(texts)
        ] == reference.encode(texts)
        assert not list(tokenizer.encode_all([]))


def test_tokenization_round_trip_preserves_documents(spark, model):
    texts = [None, "", " ", "▁ literal ▁", generate_prose(40_000, "long"), "x" * 20_000]
    rows = [*enumerate(texts), (None, "a"), (9, "twice"), (9, "twice")]
    encoded_df = tokenize(documents(spark, rows), model, verify=True)
    assert_rows(
        encoded_df.filter("doc_id < 2").select("token_ids", "n_tokens"),
        [(None, 0), ([], 0)],
    )
    decoded_df = detokenize(encoded_df.drop("text"), model)
    assert_rows(
        decoded_df.select("doc_id", "text", "round_trip"),
        [(*row, True) for row in rows],
    )
    assert_columns_preserved(decoded_df)


def test_decode_skips_control_tokens_and_replaces_invalid_ids_and_bytes(both):
    tokenizer, reference = both
    assert (
        tokenizer.decode(
            [
                1,
                *tokenizer.encode("ok"),
                2,
                None,
                -1,
                10**6,
                reference.piece_to_id("<0xC3>"),
            ]
        )
        == "ok" + "\ufffd" * 4
    )


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing.model"):
        read_model(spark, str(tmp_path / "nothing.model"))
