"""Chat formatting as a prefix tree: shared first turns are emitted once.

Conversations are range-sorted by the hashes of their turns, so that those
which begin alike follow each other depth-first.  A task reads its range in
order and emits for each conversation only the tokens that the one before it
does not share.  A token attends to the tokens before it in its own row and to
the row's ancestor intervals, and its position id counts along that path.

Ranges are cut into segments of a bounded number of tokens, and intervals stay
within a segment, so a segment is a training sample of its own.  A first turn
that very many conversations share is emitted once per segment.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import WordEncoder, tokenizer_json

# A segment takes no further conversation once it holds so many tokens.
SEGMENT = 32_768

# Texts of this role carry the loss.
LEARNED = "assistant"

_MARK = re.compile(r"(\\*</?turn>)")
_ESCAPED_MARK = re.compile(r"\\(\\*</?turn>)")
_TURN = re.compile(r"<turn>(.*)\n((?:.|\n)*?)\n</turn>\n")

FORMATTED = ("conv_id bigint, segment_id bigint, start bigint, tokens array<int>, "
             "position_ids array<int>, loss_mask array<boolean>, "
             "ancestors array<struct<start: bigint, end: bigint>>")


def escape(text: str) -> str:
    """Put a backslash before every turn mark in ``text``, so that none ends a turn."""
    return _MARK.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"\1", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text, and what ends the turn."""
    role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"<turn>{escape(role)}\n", escape(text), "\n</turn>\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def _rows(conversations, encoder: WordEncoder, segment: int):
    """One output row per conversation, in the order of the sorted range."""
    path, offset, segment_id = [], segment, None
    for conv_id, turns in conversations:
        turns = [(t["role"] or "", t["text"] or "") for t in turns]
        if offset >= segment:
            path, offset, segment_id = [], 0, conv_id
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
            shared += 1
        path = path[:shared]
        ancestors: list[list[int]] = []
        for _, begin, end in path:
            if ancestors and ancestors[-1][1] == begin:
                ancestors[-1][1] = end
            else:
                ancestors.append([begin, end])
        start, ids, mask = offset, [], []
        parts = encoder.encode([p for turn in turns[shared:] for p in turn_parts(*turn)])
        for k, turn in enumerate(turns[shared:]):
            for part, learned in zip(parts[3 * k:3 * k + 3], (False, turn[0] == LEARNED, False)):
                ids += part.tolist()
                mask += [learned] * len(part)
            path.append((turn, offset, start + len(ids)))
            offset = start + len(ids)
        depth = sum(end - begin for begin, end in ancestors)
        yield (conv_id, segment_id, start, ids, list(range(depth, depth + len(ids))), mask,
               [{"start": a, "end": b} for a, b in ancestors])


def format_conversations(turns: DataFrame, tokenizer: str | None = None,
                         segment: int = SEGMENT) -> DataFrame:
    """One row per conversation with its own tokens and what they attend to.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows stay repeated turns.  A null role or text is empty.  Rows without
    conv_id form one conversation.  A conversation equal to an earlier one of
    its segment has no tokens of its own.
    """
    content = turns.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    whole = (turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    ranged = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.list_(pa.bool_()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    names = ["conv_id", "segment_id", "start", "tokens", "position_ids", "loss_mask", "ancestors"]

    def run(batches):
        encoder = WordEncoder(content.value, plain=True)
        conversations = ((c.as_py(), t.as_py()) for batch in batches
                         for c, t in zip(batch.column(0), batch.column(1)))
        held = []
        for row in _rows(conversations, encoder, segment):
            held.append(row)
            if len(held) == 256:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    return ranged.select("conv_id", "turns").mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each conversation as its tokens and ancestor intervals give it.

    Columns: conv_id, formatted (the whole text), turns (role and text of
    each), learned (the texts under the loss mask, without escapes).
    """
    content = formatted.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_json())
    ordered = (formatted.repartition("segment_id").sortWithinPartitions("segment_id", "start")
               .select("conv_id", "segment_id", "start", "tokens", "loss_mask", "ancestors"))
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches):
        decode, current = WordEncoder(content.value, plain=True).decode, object()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["segment_id"] != current:
                    current, ids, mask = row["segment_id"], [], []
                if row["tokens"]:
                    ids, mask = ids[:row["start"]] + row["tokens"], mask[:row["start"]] + row["loss_mask"]
                spans = [(a["start"], a["end"]) for a in row["ancestors"]]
                spans.append((row["start"], row["start"] + len(row["tokens"])))
                seen = [i for a, b in spans for i in ids[a:b]]
                learns = [m for a, b in spans for m in mask[a:b]]
                text, learned, part = decode(seen), [], []
                for i, m in zip([*seen, 0], [*learns, False]):
                    if m:
                        part.append(i)
                    elif part:
                        learned.append(unescape(decode(part)))
                        part = []
                out.append((row["conv_id"], text, [dict(zip(("role", "text"), t)) for t in parse(text)], learned))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in
                 enumerate((pa.int64(), pa.string(), pa.list_(turn), pa.list_(pa.string())))],
                names=["conv_id", "formatted", "turns", "learned"])

    return ordered.mapInArrow(run, "conv_id bigint, formatted string, "
                                   "turns array<struct<role: string, text: string>>, learned array<string>")
