"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Texts are stored as a piece table: descriptors that point into two immutable buffers, one for
the batch's texts and one for the sentinels. Splitting a text splits a descriptor, a FIM form
permutes the descriptors, and the inverse permutation restores the text. Digests are computed
incrementally over the descriptors, and bytes are copied only to materialize the output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mapseam.llm.documents import select_texts
from mapseam.llm.ragged import (
    Batches,
    Ragged,
    from_binary,
    offsets_of,
    rebatch_by_text_size,
)
from mapseam.llm.words import split_words

# Sentinel tokens for the prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")
PLAIN = "plain"
# The order of prefix (0), middle (1) and suffix (2) in each form. Each follows its sentinel.
FORMS = {PLAIN: (0, 1, 2), "psm": (0, 2, 1), "spm": (2, 0, 1)}
_ORDERS = np.array(list(FORMS.values()))
# End byte offsets for each type of split unit. The end of a text is handled separately.
_UNIT_ENDS = {
    "word": lambda text: split_words(text).ends,
    "line": lambda text: np.flatnonzero(text.values == ord("\n")) + 1,
    "character": lambda text: np.flatnonzero(text.values & 0xC0 != 0x80),
}
_TEXT, _MARKS = 0, 1
_START, _END = 1, 2
_INFILLING_SCHEMA = (
    "doc_id long, n_units long, form string, prefix_chars long, middle_chars long,"
    " output string, output_sha256 string"
)


def arrange_for_infilling(
    docs: DataFrame,
    seed: int = 42,
    fim_percent: int = 50,
    spm_percent: int = 80,
    sentinels: Sequence[str] = SENTINELS,
    unit: str = "word",
) -> DataFrame:
    """Return ``doc_id, n_units, form, prefix_chars, middle_chars, output, output_sha256`` per row.

    ``fim_percent`` percent of rows are split at two unit boundaries into a prefix, middle and
    suffix, any of which may be empty. Of those, ``spm_percent`` percent use the 'spm' form and
    the rest use 'psm'. All other rows are 'plain': the output is the text and the lengths are
    null. Empty texts, null texts and texts that contain a sentinel are always 'plain'.

    The default ``unit`` is a word with its leading whitespace, or a text's trailing whitespace.
    Use 'line' (including the line feed) for source code, or 'character' to train a model to
    continue from the middle of a word.

    Sampling is based on a hash of the seed and the id (or the text if the id is null), so it is
    deterministic across duplicate rows and reruns. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. No shuffle is required.
    """
    if unit not in _UNIT_ENDS:
        raise ValueError(f"the unit must be one of {', '.join(_UNIT_ENDS)}")
    digest_expr = f"sha2('{seed}:' || coalesce(string(doc_id), text), 256) AS digest"
    random_exprs = [
        f"bigint(conv(substring(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    ]
    plain, psm, spm = range(len(FORMS))
    form_expr = f"""CASE WHEN {random_exprs[2]} % 100 >= {fim_percent} THEN {plain}
        WHEN {random_exprs[3]} % 100 < {spm_percent} THEN {spm} ELSE {psm} END AS form"""
    seeded_df = select_texts(docs).selectExpr("*", digest_expr)
    seeded_df = seeded_df.selectExpr(
        "doc_id",
        "text",
        f"array({random_exprs[0]}, {random_exprs[1]}) AS cuts",
        form_expr,
    )
    return seeded_df.mapInArrow(
        partial(_arrange_batches, marks=_validate_sentinels(sentinels), unit=unit),
        _INFILLING_SCHEMA,
    )


def restore_texts(fim_df: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Invert the FIM transformation, adding or replacing ``restored`` and ``restored_sha256``.

    The text is rebuilt from ``output`` and ``form`` alone. Both results are null if either input
    is null, the form is unknown, or the form's sentinels are missing or out of order. All rows,
    including duplicates, and all other columns are preserved. Empty input returns no rows.
    """
    base_df = fim_df.drop("restored", "restored_sha256")
    packed_df = base_df.selectExpr(
        "output AS text", "form", "struct(* EXCEPT (output)) AS row"
    )
    result_exprs = "string(NULL) AS restored", "string(NULL) AS restored_sha256"
    restore = partial(_restore_batches, marks=_validate_sentinels(sentinels))
    restored_df = packed_df.mapInArrow(
        restore, packed_df.selectExpr("*", *result_exprs).schema
    )
    return restored_df.selectExpr(
        "row.*", "text AS output", "restored", "restored_sha256"
    )


class PieceTable(NamedTuple):
    """A batch of texts, where ``pieces[row, n]`` is the (buffer, start, end) of the nth piece."""

    buffers: tuple[memoryview, memoryview]
    pieces: np.ndarray

    def split_last(self, offsets: np.ndarray) -> PieceTable:
        """Split the last piece of each text at the given buffer offset."""
        pieces = np.concatenate([self.pieces, self.pieces[:, -1:]], axis=1)
        pieces[:, -2, _END] = pieces[:, -1, _START] = offsets
        return self._replace(pieces=pieces)

    def pick(self, order: np.ndarray) -> PieceTable:
        """Select pieces of each text by index, in the given order."""
        return self._replace(
            pieces=np.take_along_axis(self.pieces, order[:, :, None], axis=1)
        )

    def marked(self, marks: Sequence[bytes], row_mask: np.ndarray) -> PieceTable:
        """Insert a sentinel before every piece. Sentinels are empty where ``row_mask`` is false."""
        bounds = np.outer(row_mask, offsets_of(list(map(len, marks))))
        sentinel_pieces = np.stack(
            [np.full_like(bounds[:, 1:], _MARKS), bounds[:, :-1], bounds[:, 1:]], 2
        )
        pieces = np.stack([sentinel_pieces, self.pieces], axis=2).reshape(
            len(row_mask), -1, 3
        )
        return PieceTable((self.buffers[_TEXT], memoryview(b"".join(marks))), pieces)

    def digests(self) -> list[str]:
        """Return the SHA-256 hex digest of each text."""
        digests = []
        for views in self._views():
            digest = sha256()
            for view in views:
                digest.update(view)
            digests.append(digest.hexdigest())
        return digests

    def render(self) -> pa.Array:
        """Concatenate the pieces of each text into a string."""
        return pa.array([b"".join(views) for views in self._views()], pa.binary()).cast(
            pa.string()
        )

    def _views(self) -> Iterator[list[memoryview]]:
        for pieces in self.pieces.tolist():
            yield [self.buffers[buffer][start:end] for buffer, start, end in pieces]


def _unsplit_piece_table(text: Ragged) -> PieceTable:
    starts, ends = text.offsets[:-1], text.offsets[1:]
    pieces = np.stack([np.full_like(starts, _TEXT), starts, ends], axis=1)[:, None]
    return PieceTable((memoryview(text.values).toreadonly(), memoryview(b"")), pieces)


def _validate_sentinels(sentinels: Sequence[str]) -> list[bytes]:
    """Check that there are three sentinels that match unambiguously, and return them as bytes."""
    marks = [sentinel.encode() for sentinel in sentinels]
    has_overlap = any(
        a.startswith(b[i:]) for a in marks for b in marks for i in range(1, len(b))
    )
    if len(marks) != 3 or has_overlap or any(a in b for a, b in permutations(marks, 2)):
        raise ValueError(
            "there must be three sentinels that neither overlap nor contain another"
        )
    return marks


def _find_sentinels(texts: pa.Array, marks: Sequence[bytes]) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if absent."""
    return np.array(
        [[text.find(m) for m in marks] for text in texts.cast(pa.binary()).to_pylist()]
    )


def _unit_ends(text: Ragged, unit: str) -> Ragged:
    """Return unit end offsets with a leading zero. Each text starts at the previous unit's end."""
    is_end = np.zeros(len(text.values) + 1, bool)
    is_end[_UNIT_ENDS[unit](text)] = is_end[text.offsets] = True
    ends = np.flatnonzero(is_end)
    return Ragged(ends, np.searchsorted(ends, text.offsets))


def _arrange_batches(batches: Batches, marks: Sequence[bytes], unit: str) -> Batches:
    for batch in rebatch_by_text_size(batches):
        text = from_binary(batch["text"])
        ends = _unit_ends(text, unit)
        n_units = np.diff(ends.offsets)
        random_values = batch["cuts"].flatten().to_numpy().reshape(-1, 2)
        split_offsets = ends.values[
            ends.offsets[:-1, None] + np.sort(random_values % (n_units[:, None] + 1))
        ]
        can_split = (n_units > 0) & (_find_sentinels(batch["text"], marks) < 0).all(
            axis=1
        )
        form = batch["form"].to_numpy() * can_split
        table = (
            _unsplit_piece_table(text)
            .split_last(split_offsets[:, 0])
            .split_last(split_offsets[:, 1])
        )
        order = (2 * _ORDERS[form, :, None] + (0, 1)).reshape(len(form), -1)
        output = table.marked(marks, form > 0).pick(order)
        bounds = table.pieces[:, :, _START]
        continuation_offsets = np.flatnonzero(text.values & 0xC0 == 0x80)
        prefix_chars, middle_chars = np.diff(
            bounds - np.searchsorted(continuation_offsets, bounds)
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "form": pa.array(FORMS.keys()).take(form),
                "prefix_chars": pa.array(prefix_chars, mask=form == 0),
                "middle_chars": pa.array(middle_chars, mask=form == 0),
                "output": output.render(),
                "output_sha256": output.digests(),
            }
        )


def _restore_batches(batches: Batches, marks: Sequence[bytes]) -> Batches:
    for batch in filter(len, batches):
        outputs = batch["text"].fill_null("")
        text = from_binary(outputs)
        form = (
            pc.index_in(batch["form"], pa.array(FORMS.keys())).fill_null(-1).to_numpy()
        )
        order = _ORDERS[np.maximum(form, 0)]
        sentinel_offsets = np.take_along_axis(
            _find_sentinels(outputs, marks), order, axis=1
        )
        is_fim = (
            (form > 0)
            & (sentinel_offsets[:, 0] == 0)
            & (np.diff(sentinel_offsets) > 0).all(axis=1)
        )
        starts = text.offsets[:-1, None] + sentinel_offsets * is_fim[:, None]
        ends = starts + np.array(list(map(len, marks)))[order] * is_fim[:, None]
        table = _unsplit_piece_table(text)
        for start, end in zip(starts.T, ends.T):
            table = table.split_last(start).split_last(end)
        # After an empty first piece, sentinels and text segments alternate.
        table = table.pick(2 * np.argsort(order) + 2)
        is_valid = pc.and_(batch["text"].is_valid(), is_fim | (form == 0))
        results = {
            "restored": table.render(),
            "restored_sha256": pa.array(table.digests()),
        }
        for name, values in results.items():
            batch = batch.append_column(name, pc.if_else(is_valid, values, None))
        yield batch
