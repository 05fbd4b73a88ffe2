import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from fare_ledger.llm import tokens
from fare_ledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids

TEXT_FRAGMENTS = [
    *"     \n\n\t\r\v\x1c\x00\x85\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\ufeff",
    *"''.,<>=_-0017aAsSéÉ×÷ßİΣςжЖѠ҂中😀\u0301\u0338\u00aa",
    *["word", "Word", "'re", "'ll", "<|endoftext|>", "</w>"],
]


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 200_000)
    rng = random.Random(0)
    tokenizer = tokens.CachingTokenizer(
        Path(tokens.get_tokenizer_path(name)).read_text()
    )
    for _ in range(5):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(3000)
        ]
        assert encode_to_lists(tokenizer, texts) == [
            reference_token_ids(name, text) for text in texts
        ]
    for texts in (EDGE_CASE_TEXTS, [None], []):
        assert encode_to_lists(tokenizer, texts) == [
            reference_token_ids(name, text) for text in texts
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    assert encode_to_lists(tokens.CachingTokenizer(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]
