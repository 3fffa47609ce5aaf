"""Finding secrets, and linking the parts of credentials, with built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Some patterns are
strong enough to report alone. The others match user names, addresses and random-looking strings
that are mostly harmless, and are reported only next to a complementary part: a secret beside an
identifier or an endpoint, or either of those beside a secret.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhall.functions.expressions import prevent_filter_pushdown, aggregate_by
from tallyhall.llm.corpus import select_keyed_texts, join_results
from tallyhall.workspace import stored


class CredentialPattern(NamedTuple):
    """A pattern whose ``group`` ends the match and is the span, if it has ``min_length`` characters."""

    name: str
    pattern: str
    is_secret: bool
    is_strong: bool = False
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"',;&]+)"""
_ACCOUNT_NAMES = "user(?:_?name|_?id)?|login|uid|(?:client|app|tenant|key)_?id|account_?(?:s?id|name)"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        True,
        True,
        2,
        6,
    ),
    CredentialPattern("access", r"AKIA[A-Z0-9]{16,}", is_secret=False, is_strong=True),
    CredentialPattern("hex", r"[0-9a-f]{24,}", is_secret=True, is_strong=True),
    CredentialPattern(
        "account",
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT}{_VALUE}",
        is_secret=False,
        group=1,
    ),
    CredentialPattern(
        "host",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server){_ASSIGNMENT}([a-z0-9.-]++(?::\d+)?+)(?!://)",
        False,
        group=1,
    ),
    CredentialPattern(
        "endpoint",
        r"://(?:[^\s/@]*+@)?+([A-Za-z0-9.-]+(?::\d+)?)",
        is_secret=False,
        group=1,
    ),
    CredentialPattern(
        "userinfo", r"://([^\s/@:]*+:[^\s/@]++)(?=@)", is_secret=True, group=1
    ),
    CredentialPattern(
        "passphrase",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin){_ASSIGNMENT}{_VALUE}",
        is_secret=True,
        group=1,
    ),
    CredentialPattern(
        "opaque",
        r"(?<![\w+/.:-])(?=[\w+/-]{24})(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])(?=[\w+/-]*\d)[\w+/-]++={0,2}",
        is_secret=True,
    ),
)

# A scope ends at a blank line, and before a line that is a section heading in square brackets.
_SCOPE_END = CredentialPattern(
    "scope_end", r"\n(?=[ \t\r]*+(?:\n|\[[^\]\n]++\][ \t\r]*+\n))", is_secret=False
)

_FINDING = "struct<start: int, rank: int, end: int, kind: string, partner: int, covered: int, match_start: int>"


def find_secrets(documents: DataFrame, *, reach: int = 200) -> DataFrame:
    """``documents`` with their ``findings``, ordered by start and then as the ``KINDS`` are listed.

    A finding has its ``kind`` and that kind's ``rank``, ``start`` and exclusive ``end`` in code points,
    the start of its nearest ``partner`` if any, and how far earlier findings have ``covered`` the text.
    The span is the value to hide; its ``match_start`` takes in what leads up to it, such as ``token=``.
    Partners are complementary, lie in one scope, don't overlap and are at most ``reach`` apart; of
    two equally near the first counts. A weak candidate inside a strong finding is not listed again.

    Texts are searched whole. A null or empty text has no findings, and an empty table gives no rows.
    Every row stays, also repeated rows and those with a null id, and a column named ``findings`` is
    replaced. Only the positions of candidates are shuffled.
    """
    parts = stored(_extract_candidates(documents))
    linked = parts.join(
        _join_nearby_candidates(parts, reach), ["key", "rank", "start"], "left"
    )
    earlier = "PARTITION BY key ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    covered = f"coalesce(max(end) OVER ({earlier}), 0) AS covered"
    reported = linked.filter("is_strong OR partner IS NOT NULL").selectExpr(
        "key",
        f"struct(start, rank, end, kind, partner, {covered}, match_start) AS finding",
    )
    findings = aggregate_by(
        reported, ["key"], "sort_array(collect_list(finding)) AS findings"
    )
    return join_results(
        documents, findings, {"findings": array().cast(f"array<{_FINDING}>")}
    )


def redact_secrets(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """``text`` with ``mask`` in place of every finding; overlapping findings share one mask."""

    # Slicing a list of characters takes constant time per finding, whereas a substring is counted out each time.
    def masked(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        apart = F.filter(
            findings, lambda finding: finding["start"] >= finding["covered"]
        )
        kept = transform(
            apart, lambda finding: between(finding["covered"], finding["start"])
        )
        return concat_ws(
            mask, kept, between(array_max(findings["end"]), size(characters))
        )

    return when(
        size(findings) > 0, transform(array(split(text, "")), masked)[0]
    ).otherwise(text)


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """A row per candidate. Its position is the sum of the matches of its kind and the gaps before them."""
    kinds = (*CREDENTIAL_PATTERNS, _SCOPE_END)
    matches = {
        kind.name: regexp_extract_all("text", lit(kind.pattern), 0) for kind in kinds
    }
    searched = prevent_filter_pushdown(
        select_keyed_texts(documents).withColumns(matches), *matches
    )
    measured = searched.select(
        "key",
        inline(array(*(_match_lengths(rank, kind) for rank, kind in enumerate(kinds)))),
    )
    distinct = measured.filter("lengths IS NOT NULL").dropDuplicates(["key", "rank"])
    each = distinct.repartition("key").selectExpr(
        "* EXCEPT (lengths)", "posexplode(lengths) AS (number, length)"
    )
    end = "int(sum(length.gap + length.whole) OVER (PARTITION BY key, rank ORDER BY number)) AS end"
    spans = (
        each.selectExpr("*", end)
        .filter("length.span >= min_length")
        .selectExpr("*", "end - length.span AS start")
    )
    so_far = "OVER (PARTITION BY key ORDER BY start, rank)"
    scoped = spans.selectExpr(
        "*",
        f"count_if(kind = '{_SCOPE_END.name}') {so_far} AS scope",
        f"max(IF(is_strong, end, 0)) {so_far} AS strong_end",
        "end - length.whole AS match_start",
    )
    candidates = scoped.filter(
        f"kind != '{_SCOPE_END.name}' AND (is_strong OR end > strong_end)"
    )
    return candidates.select(
        "key",
        "scope",
        "rank",
        "kind",
        "is_secret",
        "is_strong",
        "start",
        "end",
        "match_start",
    )


def _match_lengths(rank: int, kind: CredentialPattern) -> Column:
    """The kind's properties and, for each of its matches, the lengths of the gap before, the match and its span."""
    spans = (
        regexp_extract_all("text", lit(kind.pattern), kind.group)
        if kind.group
        else col(kind.name)
    )
    strings = arrays_zip(
        split("text", kind.pattern).alias("gap"), col(kind.name), spans.alias("span")
    )
    lengths = transform(
        F.slice(strings, 1, size(kind.name)),
        lambda match: struct(
            length(match["gap"]).alias("gap"),
            length(match[kind.name]).alias("whole"),
            length(match["span"]).alias("span"),
        ),
    )
    return struct(
        lit(rank).alias("rank"),
        lit(kind.name).alias("kind"),
        *(
            lit(getattr(kind, name)).alias(name)
            for name in ("is_secret", "is_strong", "min_length")
        ),
        when(size(kind.name) > 0, lengths).alias("lengths"),
    )


def _join_nearby_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The interval join. Each part looks ahead into at most two bins, which hold a bounded number of starts."""
    width = reach + 1
    bins = f"explode(sequence(end DIV {width}, (end + {reach}L) DIV {width})) AS bin"
    part = "struct(rank, start, end, is_secret)"
    first = parts.selectExpr("key", "scope", bins, f"{part} AS first")
    second = parts.selectExpr(
        "key", "scope", f"start DIV {width} AS bin", f"{part} AS second"
    )
    pairs = (
        first.join(second, ["key", "scope", "bin"])
        .withColumn("distance", expr("second.start - first.end"))
        .filter(
            f"first.is_secret != second.is_secret AND distance BETWEEN 0 AND {reach}"
        )
    )
    both = "stack(2, first.rank, first.start, second.start, second.rank, second.start, first.start)"
    ends = pairs.selectExpr("key", "distance", f"{both} AS (rank, start, partner)")
    return aggregate_by(
        ends,
        ["key", "rank", "start"],
        "min_by(partner, struct(distance, partner)) AS partner",
    )
