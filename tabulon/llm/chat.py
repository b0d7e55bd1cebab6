"""Training examples from conversations: one per assistant turn, with all turns before it as context.

A turn is written as ``<s>role[INST]text</s>``. Where a role or text itself contains one of the control strings, a backslash
goes in after its first character (one more if it already has some), so that only the template's own marks are marks and
every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<s>", "[INST]", "</s>"
TRAINED = "assistant"

#: The template's marks, and other strings that common chat templates treat as control.
CONTROL = (START, END, BODY, "[/INST]", "<|")
_PLAIN = re.compile("|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL))
_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)

#: Characters of text in an output batch.
BATCH_CHARS = 8 << 20

EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long, complete boolean"


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def _conversation(turns):
    """(text, loss start, loss end, complete) of each example. Turns after the last reply come with nothing to train on."""
    text, waiting = "", None
    for role, body in turns:
        if waiting:
            yield *waiting, False
            waiting = None
        text += START + escape(role) + BODY
        start = len(text)
        text += escape(body)
        end, text = len(text), text + END
        if role == TRAINED:
            waiting = text, start, end
    yield *(waiting or (text, len(text), len(text))), True


def _examples(batches):
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    held, size = [], 0
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        for number, example in enumerate(_conversation((role, text) for _, role, text in turns)):
            held.append((conversation, number, *example))
            size += len(example[0])
            if size >= BATCH_CHARS:
                yield _batch(held, _EXAMPLE)
                held, size = [], 0
    if held:
        yield _batch(held, _EXAMPLE)


def _batch(rows, schema):
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_EXAMPLE = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()),
                      ("loss_end", pa.int64()), ("complete", pa.bool_())])
_PARSED = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("loss", pa.string()), ("chars", pa.int64()),
                     ("n_turns", pa.int64()), ("turns_sha256", pa.string())])


def expand_replies(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end, complete): an example for each assistant turn of (conv_id, turn, role, text).

    ``text`` holds the whole context and the reply; only its characters from loss_start up to loss_end are trained on.
    ``complete`` marks a conversation's last example, which holds all its turns: if the conversation doesn't end with a reply,
    that is one more example without anything to train on. Turns go by number (nulls first), then role and text; null roles and
    texts count as empty, and rows without a conv_id make up one conversation. Without turns there are no examples. A conversation must fit one example; its turns
    are streamed, never gathered in one row before that.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.drop("turn").mapInArrow(_examples, EXAMPLES)


def _parse(batches):
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["text"]) if row["complete"] else None
            digest = turns and hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
            rows.append((row["conv_id"], row["example"], unescape(row["text"][row["loss_start"]:row["loss_end"]]),
                         len(row["text"]), turns and len(turns), digest))
        if rows:
            yield _batch(rows, _PARSED)


def read_back(examples: DataFrame) -> DataFrame:
    """What formatted examples hold, by conversation: its turns, the text trained on in order, and all characters written."""
    parsed = examples.mapInArrow(_parse, "conv_id long, example long, loss string, chars long, n_turns long, turns_sha256 string")
    trained = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    return parsed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), trained.alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
             F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
