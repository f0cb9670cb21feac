"""Fill-in-the-middle training texts, and the way back to the original.

A document is cut in prefix, middle and suffix, and its segments change places
so that a model learns to write the middle last. The work is done in place, in
one byte buffer per document: sentinels go in at the cuts, and two neighbouring
segments swap by reversing each of them and then both together. The same
rotation in the other direction restores the text exactly.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrace.llm.tables import text_of

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Infilling:
    """How texts are transformed.

    ``plain_percent`` of the documents stay as they are; of the others,
    ``suffix_first_percent`` begin with the suffix. A text that holds a
    sentinel also stays, as it could not be told apart afterwards.
    """

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def swap_segments(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange ``buffer[start:border]`` and ``buffer[border:end]`` in place, by three reversals."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def draws(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def transform(text: str, doc_id: object, how: Infilling) -> tuple[bytes, str, int | None, int | None]:
    """The transformed text as UTF-8, its form, and the code points of prefix and middle (null if plain)."""
    first, second, stays, order = draws(how.seed, doc_id)
    if not text or any(s in text for s in (how.prefix, how.suffix, how.middle)) or stays % 100 >= 100 - how.plain_percent:
        return text.encode(), PLAIN, None, None
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    prefix, middle, suffix = how.sentinels()
    buffer = bytearray(text.encode())
    cut_a = len(text[:a].encode())
    cut_b = cut_a + len(text[a:b].encode())
    # Later cuts first, so that the earlier ones stay valid.
    for at, sentinel in ((cut_b, suffix), (cut_a, middle), (0, prefix)):
        buffer[at:at] = sentinel
    middle_at, suffix_at = cut_a + len(prefix), cut_b + len(prefix) + len(middle)
    if order % 100 < how.suffix_first_percent:
        swap_segments(buffer, 0, suffix_at, len(buffer))
        return bytes(buffer), SUFFIX_FIRST, a, b - a
    swap_segments(buffer, middle_at, suffix_at, len(buffer))
    return bytes(buffer), PREFIX_FIRST, a, b - a


def restore(output: str, form: str, how: Infilling) -> bytes:
    """The original text as UTF-8, from a transformed text and its form."""
    buffer = bytearray(output.encode())
    if form == PLAIN:
        return bytes(buffer)
    prefix, middle, suffix = how.sentinels()
    if form == SUFFIX_FIRST:
        swap_segments(buffer, 0, buffer.index(prefix), len(buffer))
    else:
        swap_segments(buffer, buffer.index(suffix), buffer.index(middle), len(buffer))
    for sentinel in (suffix, middle, prefix):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _texts(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def fill_in_middle(docs: DataFrame, how: Infilling = Infilling(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    Cuts and form depend on the seed and the document's id, so a second run,
    on any cluster, gives the same texts, and rows that share an id are cut by
    the same numbers. Null texts count as empty and stay plain, as do empty
    ones; a null id counts as empty text in the draw. Texts are handled whole.
    Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            outputs, forms, before, between = zip(*(transform(t, i, how) for i, t in zip(ids.to_pylist(), texts))) if texts else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, texts), pa.int64()), pa.array(forms, pa.string()), pa.array(before, pa.int64()),
                 pa.array(between, pa.int64()), _texts(outputs)], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return (docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
            .mapInArrow(rows, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", id_column))


def restore_texts(transformed: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """``transformed`` plus ``restored``: the original text, rebuilt from ``output`` and ``form``."""
    fields = [f for f in transformed.schema if f.name != "restored"]
    names = [f.name for f in fields]
    at = [names.index("output"), names.index("form")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = (batch.column(k).to_pylist() for k in at)
            texts = _texts([restore(o, f, how) for o, f in zip(outputs, forms)])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, "restored"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return transformed.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(rows, f"{schema}, restored string")
