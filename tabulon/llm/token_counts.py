"""Token counts of whole texts without encoding them whole.

The vocabulary is examined once: no piece of it may hold a space after another character, so that no merge crosses the
start of a word and a text's count is the sum over its words. Every piece that alone encodes to a single token counts as
one from then on; only other words are merged by the tokenizer, once each, and remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tabulon.sources.tables import read_table

#: Texts of more tokens don't fit a training window. Words remembered before the memory starts anew.
LIMIT, REMEMBERED = 4096, 600_000

SPACE = "▁"  # how the vocabulary writes a space
_RUNS = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Token counts by word, a word being what follows one space; unknown words are merged when first asked for."""

    def __init__(self, model_file: str):
        self.encoder = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.encoder.serialized_model_proto())
        rule, pieces = model.normalizer_spec, [p.piece for p in model.pieces if p.type == p.NORMAL]
        #: Whether words can be counted apart: spaces start words, and texts are taken as they are.
        self.apart = (rule.add_dummy_prefix and not rule.remove_extra_whitespaces and not rule.precompiled_charsmap
                      and not any(p.type == p.USER_DEFINED for p in model.pieces)
                      and not any(SPACE in p.lstrip(SPACE) for p in pieces))
        words = [p[1:] for p in pieces if p[0] == SPACE and SPACE not in p[1:]]
        self.single = {w: 1 for w, ids in zip(words, self.encoder.encode(words, num_threads=1)) if len(ids) == 1}
        self.single[""] = len(self.encoder.encode("a ")) - len(self.encoder.encode("a"))  # a space that ends a text
        super().__init__(self.single)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.single)
        count = self[word] = len(self.encoder.encode(word))
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a whole text, as the tokenizer itself would count them."""
        if not self.apart or not text:
            return len(self.encoder.encode(text))
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":  # runs of spaces merge among themselves
            return sum(self[run[1:]] for run in _RUNS.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


word_counts = lru_cache(maxsize=1)(WordCounts)  # one per Python worker


def _counted(batches, model_file):
    counts = word_counts(model_file)
    for batch in batches:
        tokens = [counts.of_text(text.as_py()) for text in batch.column("text")]
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tokens, pa.int64())], names=[*kept.schema.names, "n_tokens"])


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes long, n_tokens long): one row per row of ``docs``, null text counting as empty (no tokens).

    Nothing is added to a text or cut from it; strings of control tokens inside it are ordinary text. Null and repeated
    keys are kept as they are. An empty table gives no rows.
    """
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select(rows[0], F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(partial(_counted, model_file=model_file), rows.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model).withColumn("over_limit", F.col("n_tokens") > LIMIT)
