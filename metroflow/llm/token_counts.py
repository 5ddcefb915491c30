"""Token counts without token ids.

The number of pieces is worked out once per distinct word of the corpus, joined
to each document's word frequencies (see ``word_exchange``) and summed.

Defined results for odd rows: a NULL or empty text has no tokens; repeated rows
and NULL ids are counted one by one; an empty table gives an empty result;
other columns are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metroflow.llm.byte_bpe import sums_per_document
from metroflow.llm.word_exchange import AnsweredBlock, answer_words, block_words, per_document


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of every document, for the tokenizer given as JSON text.

    The tokenizer must split at white space. Special strings inside texts count
    as the library counts them by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counter():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        return lambda words: [np.array([len(tokenizer.encode(w, add_special_tokens=False))]) for w in words]

    def finish(block: AnsweredBlock) -> list[pa.Array]:
        tokens = sums_per_document(block.answers[block.positions] * block.counts, block.entries)
        return [pa.array(block.text_sizes), pa.array(tokens)]

    blocks = block_words(docs, id_col, text_col, ordered=False)
    return per_document(blocks, answer_words(blocks, counter), finish, "n_bytes long, n_tokens long")
