"""Secret detection and redaction in pure Spark SQL, without a shuffle.

Regex patterns detect known secret formats. Any other long key-like string is flagged if it is
much more likely under the Markov model of random strings than under the model of identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mapseam.llm.documents import select_texts, replace_document_text
from mapseam.llm.secret_model import SecretModel

_ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?"
    r"([A-Za-z0-9+/_.=-]+)"
)
# Known secret formats: a regex and a SQL predicate that each match (``found``) must satisfy.
PATTERNS = {
    "assign": (
        _ASSIGNMENT,
        f"length(regexp_extract(found, r'{_ASSIGNMENT}', 2)) >= 12",
    ),
    "access": ("AKIA[A-Z0-9]{14,}", "true"),
    "hex": ("[0-9a-f]{16,}", "true"),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)
_CANDIDATE = r"(?<![\w+/-])[\w+/-]{16,}={0,2}"
_CHUNK_CHARACTERS = 1024


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 12.0
) -> DataFrame:
    """Detect secrets and return ``doc_id, spans`` for every row.

    Each span is ``kind, start, end``, with offsets in code points and an exclusive end.
    Spans are sorted by start, then in the order of ``KINDS``. Each pattern is matched
    independently, leftmost first, so different kinds may overlap. A key-like string of 16 or
    more characters is added as ``random`` if its log-likelihood ratio is at least ``min_bits``
    and no other span contains it. Texts are scanned in full; null or empty texts have no spans.
    Duplicate rows and rows with a null id each get their own result. Other columns are
    ignored, and empty input returns no rows.
    """
    return _with_spans(select_texts(docs), model, min_bits).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 12.0,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping secrets with ``mask``, keeping all rows and columns.

    Texts without secrets, including nulls, are unchanged. If an ``n_chars`` column exists,
    it is updated for the modified texts.
    """
    df = docs.selectExpr("struct(*) AS document", "coalesce(text, '') AS text")
    # Indexing into UTF-8 requires a scan from the start, so take substrings from small chunks.
    chunks = f"regexp_extract_all(text, r'(?s).{{1,{_CHUNK_CHARACTERS}}}', 0)"
    first, last = (
        f"int(gap.{bound} div {_CHUNK_CHARACTERS})" for bound in ("start", "end")
    )
    chunk_text = f"array_join(slice(chunks, {first} + 1, {last} - {first} + 1), '')"
    gap_text = f"substring({chunk_text}, gap.start % {_CHUNK_CHARACTERS} + 1, gap.end - gap.start)"
    starts = f"array(0) || {_prefix_scan('spans.end', 'greatest({}, {})')}"
    ends = "spans.start || array(length(text))"
    gaps = f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a, 'end', b))"
    segments = (
        f"transform(filter({gaps}, gap -> gap.start <= gap.end), gap -> {gap_text})"
    )
    redacted = f"array_join({_let('chunks', chunks, segments)}, string(X'{mask.encode().hex()}'))"
    text_expr = f"IF(size(spans) = 0, document.text, {redacted}) AS text"
    return replace_document_text(
        _with_spans(df, model, min_bits).selectExpr("document", text_expr)
    )


def _with_spans(df: DataFrame, model: SecretModel, min_bits: float) -> DataFrame:
    rules = [
        *PATTERNS.values(),
        (_CANDIDATE, f"{model.log_ratio('found')} >= {min_bits!r}D"),
    ]
    matches = " || ".join(_match_spans(kind, *rule) for kind, rule in enumerate(rules))
    should_keep = (
        f"span.kind < {len(PATTERNS)} OR span.end > coalesce(get(reach, n - 1), 0)"
    )
    running_max_end = _prefix_scan("every.end", "greatest({}, {})")
    filtered = _let(
        "reach", running_max_end, f"filter(every, (span, n) -> {should_keep})"
    )
    struct = f"named_struct('kind', array{KINDS}[span.kind], 'start', span.start, 'end', span.end)"
    spans = f"transform({_let('every', f'sort_array({matches})', filtered)}, span -> {struct})"
    return df.selectExpr("*", f"{spans} AS spans")


def _match_spans(kind: int, pattern: str, predicate: str) -> str:
    """Build SQL for the ``start, kind, end`` of matches in ``text`` that satisfy the predicate.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of
    the matches and the text between them. This is skipped if no match satisfies the predicate.
    """
    valid_idx = (
        f"filter(transform(matches, (found, n) -> IF({predicate}, n, -1)), n -> n >= 0)"
    )
    gaps = f"slice(split(text, r'{pattern}'), 1, size(matches))"
    lengths = f"zip_with({gaps}, matches, (gap, found) -> length(gap) + length(found))"
    span = f"named_struct('start', ends[n] - length(matches[n]), 'kind', {kind}, 'end', ends[n])"
    spans = _let(
        "ends", _prefix_scan(lengths, "{} + {}"), f"transform(passing, n -> {span})"
    )
    spans_or_empty = _let(
        "passing", valid_idx, f"IF(size(passing) = 0, array(), {spans})"
    )
    return _let("matches", f"regexp_extract_all(text, r'{pattern}', 0)", spans_or_empty)


def _prefix_scan(array_expr: str, op_template: str) -> str:
    """Build SQL for an array's running sum or maximum, using log n passes of doubling stride."""
    combined = op_template.format(
        "own", "coalesce(get(so_far, at - shiftleft(1, pass)), 0)"
    )
    step = f"(so_far, pass) -> transform(so_far, (own, at) -> {combined})"
    passes = "sequence(0, int(log2(size(numbers) + 1)))"
    return _let("numbers", array_expr, f"aggregate({passes}, numbers, {step})")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
