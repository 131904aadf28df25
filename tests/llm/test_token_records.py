"""Test token records against the reference tokenizer and the documented file format."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.queries import token_record_digests
from orderlake.llm.token_records import TokenRecords, encode_record, decode_record
from orderlake.llm.tokenizing import Encoder
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose, read_rows


def test_edge_case_rows_round_trip_through_record_files(spark, corpus):
    digests = sorted(
        token_record_digests(spark, corpus).collect(), key=lambda row: row.start
    )
    encoded = [
        (row["doc_id"], np.array([*plain.encode_text(row["text"]), 2], "<u4"))
        for row in read_rows(corpus)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in digests],
        [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded],
    )
    assert [row.start for row in digests] == [
        0,
        *accumulate(row.n_tokens for row in digests[:-1]),
    ]
    assert digests == sorted(
        digests, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )


def test_empty_corpus_returns_no_records(spark, empty_corpus):
    assert token_record_digests(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("cache_bytes", [0, 10**6])
def test_encoder_matches_reference_tokenizer(name, by_word, cache_bytes):
    encoder = Encoder(plain.load_tokenizer(name).to_str(), cache_bytes)
    assert encoder.by_word == by_word
    for texts in (
        ["", " "],
        [generate_prose(1, 3000), "ΟΔΟΣ J̌ <|endoftext|>x y"],
        [" "],
        [generate_prose(1, 20), ""],
    ):
        sliced = pa.array(["skipped", *texts])[1:]
        assert encoder.encode(sliced).to_pylist() == [
            plain.encode_text(text, name) for text in texts
        ]


def test_shards_are_contiguous_and_support_shuffled_reads(spark, tmp_path):
    texts = [generate_prose(seed, seed % 9) for seed in range(60)]
    eos_id = 70_000
    expected = {
        doc_id: [*plain.encode_text(text), eos_id] for doc_id, text in enumerate(texts)
    }
    dataset = TokenRecords(spark, str(tmp_path))
    dataset.write(documents(spark, texts), plain.tokenizer_path(), eos_id, shards=4)

    files = sorted(tmp_path.glob("records/*"))
    data = b"".join(file.read_bytes() for file in files)
    parsed_records = []
    while data:
        length, _, doc_id, has_id, token_width = struct.unpack_from("<QIq?B", data)
        assert (has_id, token_width) == (True, 4)
        parsed_records.append(
            (doc_id, np.frombuffer(data[22 : 12 + length], "<u4").tolist())
        )
        data = data[16 + length :]
    assert len(files) == 4 and parsed_records == list(expected.items())

    shuffled = dataset.read(dataset.shuffled_index(seed=1)).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in shuffled
    } == expected
    assert [row.doc_id for row in shuffled] != list(expected)
    with pytest.raises(FileExistsError):
        dataset.write(documents(spark, texts), plain.tokenizer_path(), eos_id)


def test_decode_detects_bit_flips_and_truncation():
    record = encode_record(b"payload")
    assert decode_record(record) == b"payload"
    # Simulate corruption by flipping each bit in turn.
    flipped = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    for corrupt_record in [*flipped, record[:-1], b""]:
        with pytest.raises(ValueError, match="damaged"):
            decode_record(corrupt_record)
