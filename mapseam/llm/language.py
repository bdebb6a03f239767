"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams (n = 1 to 3) of lowercased words,
with a space marking each word boundary. Each document is assigned the language whose
profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapseam.frames import aggregate_by
from mapseam.llm.documents import select_texts
from mapseam.llm.ragged import Batches, concat_ranges, rebatch_by_text_size

UNDETERMINED = "und"
# Profiles are sent to every task, so more labels than this are rejected as a likely mistake.
MAX_LANGUAGES = 4096
_CHARACTER_BITS = 21
_CHUNK_CHARACTERS = 1 << 16


class LanguageProfiles(NamedTuple):
    """The ``rank`` of each ``gram`` in the profile of a ``language``, sorted by gram."""

    names: list[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the closest language and its score, 1 - normalized out-of-place distance."""
        if not len(ngrams) or not self.names:
            return UNDETERMINED, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        match_starts = np.searchsorted(self.gram, doc_profile)
        match_counts = np.searchsorted(self.gram, doc_profile, "right") - match_starts
        matches = concat_ranges(match_starts, match_counts)
        rank_diff = np.abs(
            self.rank[matches] - np.repeat(np.arange(len(doc_profile)), match_counts)
        )
        # An n-gram missing from a profile gets the maximum penalty, which is the profile size.
        similarity = np.bincount(
            self.language[matches], self.size - rank_diff, len(self.names)
        )
        best = similarity.argmax()
        return self.names[best], float(
            similarity[best] / (self.size * len(doc_profile))
        )


def train_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build one profile per ``lang`` from n-gram counts over the full text of its documents.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted
    each time. Frequency ties are broken by n-gram length, then by code point.
    """
    labeled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    counts_df = labeled_df.mapInArrow(
        _count_by_language, "lang string, gram bigint, n bigint"
    )
    rank = "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS rank"
    ranked_df = aggregate_by(counts_df, ["lang", "gram"], "sum(n) AS n").selectExpr(
        "lang", "gram", rank
    )
    table = (
        ranked_df.filter(f"rank <= {size}").limit(MAX_LANGUAGES * size + 1).toArrow()
    )
    table = table.sort_by("gram")
    names, language = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    gram = table["gram"].to_numpy()
    rank = table["rank"].to_numpy() - 1
    return LanguageProfiles(names.tolist(), size, gram, language, rank)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full text and return ``doc_id, lang_pred, score``.

    Scores range from 0 (no shared n-grams) to 1 (identical ranking). Ties are broken by
    language name. The result is ``und`` with score 0 if the text is null or has no letters,
    or if there are no profiles. Duplicate rows are preserved, empty input returns no rows,
    and other columns are ignored. No shuffle is required.
    """

    def identify(batches: Batches) -> Batches:
        is_letter = _letter_table()
        for batch in rebatch_by_text_size(batches):
            predictions = [
                profiles.nearest(*_count_ngrams(text, is_letter))
                for text in batch["text"].to_pylist()
            ]
            names, scores = map(list, zip(*predictions))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": names, "score": scores}
            )

    return select_texts(docs).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double"
    )


def _count_by_language(batches: Batches) -> Batches:
    is_letter = _letter_table()
    for batch in rebatch_by_text_size(batches):
        texts_by_language = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language.setdefault(lang, []).append(text)
        for lang, texts in texts_by_language.items():
            ngrams, counts = _count_ngrams(" ".join(texts), is_letter)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _count_ngrams(text: str, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts, processing long texts in chunks."""
    padded = f"  {text.lower()} "
    partial_counts = []
    for start in range(0, len(padded) - 2, _CHUNK_CHARACTERS):
        ngrams = _extract_ngrams(
            padded[start : start + _CHUNK_CHARACTERS + 2], is_letter
        )
        partial_counts.append(np.unique(ngrams, return_counts=True))
        if sum(len(ngrams) for ngrams, _ in partial_counts) > 4 * len(
            partial_counts[0][0]
        ):
            partial_counts = [_merge_counts(partial_counts)]
    return _merge_counts(partial_counts) if partial_counts[1:] else partial_counts[0]


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    all_ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _extract_ngrams(chunk: str, is_letter: np.ndarray) -> np.ndarray:
    """Return the n-grams at every position but the first and last, as bit-packed code points."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.int64)
    letter_mask = is_letter.take(code_points)
    code_points = np.where(letter_mask, code_points, ord(" "))
    bigrams = code_points[:-1] << _CHARACTER_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CHARACTER_BITS | code_points[2:]
    inner_mask = letter_mask[1:-1]
    return np.concatenate(
        [
            code_points[1:-1][inner_mask],
            bigrams[1:][inner_mask | letter_mask[2:]],
            trigrams[inner_mask],
        ]
    )


def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
