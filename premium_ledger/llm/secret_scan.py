"""Find and redact credentials, matching all rules in a single pass over the bytes.

The combined automaton scans the text backwards, so its accepting states mark exactly the byte offsets where
a match starts. Each rule's own automaton then runs forwards from only those offsets to find the match end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.llm.arrays import blocks, to_utf8_buffer
from premium_ledger.llm.automaton import SEPARATOR, Automaton
from premium_ledger.llm.frames import sanitize_text

SCAN_BYTES = 4 << 20
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern, with an optional ``context`` pattern that must immediately precede it.

    Matches are leftmost-longest and do not overlap within a rule. Secrets shorter than ``min_length``
    characters are dropped after matching. A span includes the context only if ``whole_match`` is set.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str | None = None
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        context=r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", 40),
    SecretRule("slack", r"xox[abprs]-[0-9]+-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 28),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule(
        "bearer",
        r"[A-Za-z0-9+/_.=~-]+",
        16,
        context=r"(?i)authorization:\x20*(bearer|basic)\x20+",
    ),
    SecretRule("url_login", r"[\w.%+-]+:[\w.%+!$*~-]+@", 8, context=r"://"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    def __init__(self, rules: Sequence[SecretRule] = ALL_RULES):
        self._kinds = [rule.kind for rule in rules]
        self._min_lengths = np.array([rule.min_length for rule in rules])
        self._whole_matches = [rule.whole_match for rule in rules]
        self._secrets = [Automaton.compile([rule.secret]) for rule in rules]
        self._contexts = [
            rule.context and Automaton.compile([rule.context]) for rule in rules
        ]
        full_patterns = [
            f"({rule.context})({rule.secret})" if rule.context else rule.secret
            for rule in rules
        ]
        self.combined = Automaton.compile(full_patterns, anywhere=True, backwards=True)

    def _matches(
        self, rule_id: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(span_start, rule_id, secret_start, end)``, given every byte offset where the rule matches."""
        context = self._contexts[rule_id]
        secret = self._secrets[rule_id]
        i = 0
        while i < len(starts):
            secret_starts = (
                context.match_ends(data, starts[i])[::-1] if context else [starts[i]]
            )
            candidates = (
                (pos, ends[-1])
                for pos in secret_starts
                if (ends := secret.match_ends(data, pos))
            )
            start, end = next(candidates)
            yield (
                starts[i] if self._whole_matches[rule_id] else start
            ), rule_id, start, end
            i = starts.searchsorted(end)

    def _scan_block(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        data, offsets = np.insert(data, offsets[1:], SEPARATOR), offsets + np.arange(
            len(offsets)
        )
        states = self.combined.run(data[::-1])[::-1]
        match_starts = np.flatnonzero((self.combined.accepts > 0)[states])
        rule_masks = self.combined.accepts[states[match_starts]]
        raw_bytes = data.tobytes()
        matches = sorted(
            match
            for rule_id in range(len(self._kinds))
            for match in self._matches(
                rule_id, raw_bytes, match_starts[rule_masks >> rule_id & 1 == 1]
            )
        )
        starts, rule_ids, secret_starts, ends = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        text_indices = offsets.searchsorted(starts, "right") - 1

        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, secret_starts, ends = (
            pos - continuations.searchsorted(pos)
            for pos in (offsets[text_indices], starts, secret_starts, ends)
        )
        is_long_enough = ends - secret_starts >= self._min_lengths[rule_ids]
        spans = pa.StructArray.from_arrays(
            [
                pa.array(self._kinds).take(rule_ids),
                starts - text_starts,
                ends - text_starts,
            ],
            ["kind", "start", "end"],
        ).filter(is_long_enough)
        return pa.ListArray.from_arrays(
            text_indices[is_long_enough].searchsorted(np.arange(len(offsets))), spans
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans as end-exclusive code point offsets, sorted by start, then rule order."""
        return pa.concat_arrays(
            [self._scan_block(texts[block]) for block in blocks(texts, SCAN_BYTES)]
        )

    def redact(self, texts: pa.Array, mask: str) -> pa.Array:
        """Replace each group of overlapping secrets with one mask. Texts without secrets become null."""
        spans = self.scan(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(spans.value_lengths()):
            text = texts[row].as_py()
            clean_parts = []
            cursor = 0
            for span in spans[row].as_py():
                if span["start"] >= cursor:
                    clean_parts.append(text[cursor : span["start"]])
                cursor = max(cursor, span["end"])
            redacted[row] = mask.join([*clean_parts, text[cursor:]])
        return pa.array(redacted, pa.string())


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each secret in ``text``; see ``SecretScanner.scan``.

    A null or empty text has no spans, and long texts are never truncated. Spans from different rules may
    overlap. All rows are kept, including duplicates, and an existing ``spans`` column is replaced.
    """
    scanner = SecretScanner(rules)

    @F.arrow_udf(SPANS_SCHEMA)
    def secret_spans(texts: pa.Array) -> pa.Array:
        return scanner.scan(texts)

    return docs.withColumn("spans", secret_spans(sanitize_text()))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES, mask: str = "[REDACTED]"
):
    """Mask the secrets in ``text`` and update ``n_chars`` if that column exists.

    Rows without secrets, including those with null text, are returned unchanged.
    """
    scanner = SecretScanner(rules)

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return scanner.redact(texts, mask)

    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return (
        docs.select(
            F.struct("*").alias("row"), redact_texts(sanitize_text()).alias("redacted")
        )
        .select(
            F.when(F.isnull("redacted"), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
