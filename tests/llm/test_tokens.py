import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from premium_ledger.llm import queries, tokens
from premium_ledger.llm.token_files import (
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from premium_ledger.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_prose,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'!<|>aZ09éßñİªµſ \u0085 　́\x1c中😀Σ",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.one_of(
    st.none(), st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[CachingEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json, end_id=2), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, end_id: int = 2
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def encode_texts(encoder: CachingEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    assert encoder.takes_short_cuts
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(both_encoders, monkeypatch):
    encoder, tokenizer = both_encoders
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert encode_texts(encoder, [generate_prose(200, seed)]) == [
            reference_token_ids(tokenizer, generate_prose(200, seed))
        ]


def test_falls_back_to_full_text_encoding_when_merges_cross_spaces():
    vocabulary = {"o": 0, "f": 1, " ": 3, "t": 4, "f ": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("f", " ")]))
    encoder = CachingEncoder(tokenizer.to_str(), end_id=2)
    assert not encoder.takes_short_cuts
    assert encode_texts(encoder, ["of t"]) == [[0, 5, 4, 2]]


def test_token_files_contain_all_rows_in_doc_id_order(scattered, tmp_path):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = EDGE_CASE_ROWS + [(1000 - i, generate_prose(40, i)) for i in range(60)]
    write_token_files(
        with_clashing_columns(documents(scattered, rows)), str(tmp_path), path, end_id=2
    )

    actual = read_token_files(scattered, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    assert sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sorted_rows(
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text, *_ in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()

    shards = read_manifest(scattered, str(tmp_path)).orderBy("shard").collect()
    all_ids = np.concatenate(
        [np.memmap(tmp_path / f"{shard.name}.tokens", "<u2", "r") for shard in shards]
    )
    assert len(shards) == 3
    assert all_ids.astype("<u4").tobytes() == b"".join(row.ids for row in actual)
    last_shard = Shard.open(str(tmp_path), shards[-1].name, shards[-1].id_bytes)
    assert last_shard[len(last_shard) - 1].tolist() == reference_token_ids(
        tokenizer, generate_prose(40, 0)
    )


def test_ignores_orphaned_files_from_failed_task_attempt(spark, tmp_path):
    for suffix in ("tokens", "offsets", "docs"):
        (tmp_path / f"shard-000000-lost.{suffix}").write_bytes(bytes(24))
    write_token_files(
        documents(spark, [(1, "a b")]),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        2,
    )
    assert sorted_rows(read_token_files(spark, str(tmp_path)).drop("ids")) == [
        (1, 0, 3)
    ]


def test_large_vocabulary_uses_32_bit_ids(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "far": 70_000}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "wide.json"))
    write_token_files(
        documents(spark, [(1, "far off")]),
        str(tmp_path),
        str(tmp_path / "wide.json"),
        2,
    )
    [row] = read_token_files(spark, str(tmp_path)).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [70_000, 0, 2]


def test_empty_input_writes_no_documents(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_encoding(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    start = 0
    expected = []
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(reference_token_ids(tokenizer, doc["text"]), "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted_rows(queries.token_files(spark, small_dir)) == sorted_rows(expected)
