import json
import random
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from delaylab.llm.bpe import BytePairCodec, decode, encode
from delaylab.llm.corpus import read_table, get_tokenizer_path
from delaylab.llm.queries import BPE_VOCABULARY_FILE, byte_pair_digests
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_colliding_columns,
    sha256_hex,
    make_documents,
)
from tests.support import assert_rows_equal, make_df, collect_rows

LOSSLESS_VOCABULARY = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [BPE_VOCABULARY_FILE, LOSSLESS_VOCABULARY])
def test_encode_and_decode_match_tokenizers_library(name):
    rng = random.Random(0)
    fragments = [
        *"aaeeinst'  \n\t\x1c\x85 ́!1²ΣİẞÉ😀中",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "'ll",
    ]
    texts = [
        "",
        "<|endoftext|>",
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "aeinst", "!.")
        for length in (*range(60, 70), 5000)
    ]
    # Cover nearly every Unicode character in use: next to letters, combining marks and punctuation, and in NFD form.
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Co")
    ]
    texts += [
        f"a{char}̣b!{char}! {unicodedata.normalize('NFD', char)}"
        for char in characters
        if not "㐀" < char < "힣"
    ]

    codec = BytePairCodec(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids = codec.new_encoder()(texts)
    expected = [
        encoded.ids
        for encoded in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(spark):
    codec = BytePairCodec(get_tokenizer_path(LOSSLESS_VOCABULARY))
    encoded_df = encode(
        add_colliding_columns(make_documents(spark, EDGE_CASE_ROWS)), codec
    )
    assert_rows_equal(
        encoded_df.select("doc_id", decode("ids", codec)),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decode_handles_nulls_and_truncated_utf8(spark):
    codec = BytePairCodec(get_tokenizer_path(LOSSLESS_VOCABULARY))
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        [(1, None), (2, []), (3, [64, None]), (4, [64, 127])],
    ).coalesce(1)
    assert_rows_equal(
        ids_df.select("n", decode("ids", codec)),
        [(1, None), (2, ""), (3, None), (4, "a�")],
    )


def test_job_digests_match_tokenizers_library(spark, small_dir):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_VOCABULARY_FILE))
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    ):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert_rows_equal(byte_pair_digests(spark, small_dir), expected)


def test_rejects_unsupported_normalizer(tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path(BPE_VOCABULARY_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps({**tokenizer_config, "normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        BytePairCodec(f"{tmp_path}/other.json")
