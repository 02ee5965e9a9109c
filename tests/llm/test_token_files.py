import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_rows, documents
from tokentrail.llm import queries, simple8b
from tokentrail.llm.token_files import read_token_files, write_token_files
from tokentrail.llm.tokenizing import ID_DTYPE, Encoder, tokenizer_file

pytestmark = pytest.mark.usefixtures("tokenizer_folder")

FRAGMENTS = [
    *" \n\t\r\x1c\x00\u0085\u00a0\u2003\u3000\u180e\ufeff.,!#$'aZΣİß9é\u0301\u0338<=中\U0001f600",
    *["  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>"],
]
fuzz_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
max_values = st.integers(0, 32).map(lambda bits: 2**bits - 1)
run_specs = st.tuples(max_values, st.integers(0, 700), st.booleans())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    definition = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_encoder_matches_tokenizer(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def reference_layout(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), np.array(ids, ID_DTYPE).tobytes()))
        start += len(ids)
    return expected


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(fuzz_texts | st.text(max_size=12), min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(both, texts):
    assert both[0].splits_at_words
    assert_encoder_matches_tokenizer(*both, texts)


def test_encodes_full_text_when_tokenizer_does_not_split_at_words():
    definition = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    assert not encoder.splits_at_words
    assert_encoder_matches_tokenizer(encoder, tokenizer, ["One, two.\nThree", ""])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(run_specs, max_size=8), st.data())
def test_simple8b_round_trips_arbitrary_slices(specs, data):
    rng = np.random.default_rng(0)
    runs = [
        rng.integers(max_value * is_constant, max_value + 1, count)
        for max_value, count, is_constant in specs
    ]
    ids = np.concatenate([np.zeros(0, int), *runs])
    encoded = simple8b.encode(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert encoded.decode().tolist() == ids.tolist()
    assert encoded.decode(start, end).tolist() == ids[start:end].tolist()


def test_simple8b_packs_max_ids_per_word():
    encoded = simple8b.encode([2000, 2001, 2002, 2003, 2004])
    payload = sum(code << 12 * slot for slot, code in enumerate(range(2001, 2006)))
    assert encoded.words.tolist() == [11 << 60 | payload]


def test_simple8b_escapes_outliers_instead_of_increasing_bit_width():
    ids = np.where(np.arange(6000) % 20, 5, 4_000_000_000)
    encoded = simple8b.encode(ids)
    assert (len(encoded.escapes), len(encoded.words) < 330) == (300, True)
    assert encoded.decode(1500, 4500).tolist() == ids[1500:4500].tolist()


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    expected = reference_layout(collect_rows(queries.read_documents(spark, sample_dir)))
    actual = collect_rows(queries.token_file_index(spark, sample_dir).orderBy("doc_id"))
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]


def test_round_trips_edge_case_rows_and_ignores_orphaned_files(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "new folder"
    docs = documents(spark, rows, "part", *CONFLICTING_COLUMNS)
    write_token_files(
        docs, str(output_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    (output_dir / "tokens-000000-abandoned.s8b").write_bytes(b"half a frame")
    assert collect_rows(
        read_token_files(spark, str(output_dir)).orderBy("start")
    ) == reference_layout(rows)


def test_handles_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    assert read_token_files(spark, output_dir).isEmpty()
