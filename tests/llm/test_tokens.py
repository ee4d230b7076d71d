import itertools
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabrisk.llm.tokens import default_tokenizer_file, load_encoder
from tests.llm.rows import EDGE_CASE_TEXTS, generate_text


@pytest.mark.parametrize(
    "slices",
    [
        [
            [""],
            [generate_text(1, 900), ""],
            ["", ""],
            EDGE_CASE_TEXTS[1:],
            [generate_text(2, 50)],
            [""],
        ],
        [[""]],
    ],
)
def test_encode_slices_matches_reference_tokenizer(slices):
    tokenizer_json = Path(default_tokenizer_file()).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoded = load_encoder(tokenizer_json).encode_slices(list(map(pa.array, slices)))
    for texts, (ids, offsets) in zip(slices, encoded, strict=True):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected
