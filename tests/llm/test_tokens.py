"""Token ids equal those of the plain tokenizer, also around added tokens."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from recordlens.llm.tokens import BatchTokenizer


def test_added_tokens_in_a_text():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    # made-up texts that hold control strings
    texts = ["One ends.<|endoftext|>Two starts", "<|endoftext|>", "<|ENDOFTEXT|> Not one", "a <|startoftext|>, b <|endoftext|><|endoftext|>!", "Plain text", "BELGELERİ, İ! Σ.", None]
    plain = Tokenizer.from_str(definition)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids, sizes = BatchTokenizer(definition).encode(pa.array(texts))
    assert want[1] == [plain.token_to_id("<|endoftext|>")]
    assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == [len(w) for w in want]
