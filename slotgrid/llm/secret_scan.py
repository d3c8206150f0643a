"""Incremental secret scanning across all file versions, deduplicated by content.

Each version's text is a blob identified by its SHA-256. A ledger records which rule versions have
scanned each blob, along with their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, so a new commit scans only its new blobs and a rule change reruns only that rule.
The ledger stores offsets, never secret values. Only built-in Spark SQL functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.expressions import let, prefix_sums
from slotgrid.llm.salting import join_group_aggregates
from slotgrid.llm.words import content_digest, text_or_empty
from slotgrid.operators.joins import broadcast_if_small
from slotgrid.storage.scratch import materialize
from slotgrid.storage.table import Table

_FINDINGS_SCHEMA = "array<struct<start:int,end:int,version:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must never produce an empty match. A finding spans the secret captured by ``group``,
    which must end where the match ends. Secrets shorter than ``least_length`` characters are
    dropped, and the search resumes after them. With ``whole_match``, the remaining findings span
    the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A version derived from a hash of the rule's fields, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("url_login", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", group=1),
)

# Reports span the whole assignment, including the name. Redaction replaces only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES
)


class BlobLedger:
    """Tracks scan results in a table with one row per blob for each run that scanned it.

    ``versions`` must have a ``text`` column. Other columns, such as a path or commit, may have any
    name and contain nulls. Null text is treated as the empty blob. Texts are scanned in full,
    duplicate rows are scanned once but each gets a result, and empty input is a no-op. Each run is
    committed atomically.
    """

    def __init__(self, table: Table, rules: Sequence[SecretRule] = DEFAULT_RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and each kind only once")
        self.table = table
        self.rules = tuple(rules)

    def unseen(self, versions: DataFrame) -> DataFrame:
        """Return ``blob_id``, ``text`` and pending ``rule_versions`` for blobs that need a scan."""
        rule_versions = F.lit([rule.version for rule in self.rules])
        blobs = versions.select(
            content_digest().alias("blob_id"), text_or_empty().alias("text")
        )
        # Map-side deduplication keeps a blob with very many paths from becoming a hot key.
        blobs = blobs.dropDuplicates(["blob_id"])
        if not self.table.exists():
            return blobs.withColumn("rule_versions", rule_versions)
        scanned = _collect_per_blob(self.table.read(), "rule_versions")
        missing = F.coalesce(
            F.array_except(rule_versions, "rule_versions"), rule_versions
        )
        pending = blobs.drop("text").join(scanned, "blob_id", "left")
        pending = pending.withColumn("rule_versions", missing).where(
            F.size("rule_versions") > 0
        )
        # Compare blob ids first so that a small increment doesn't shuffle already scanned text.
        pending = materialize(pending)
        to_scan = blobs.join(
            broadcast_if_small(pending.select("blob_id")), "blob_id", "semi"
        )
        return to_scan.join(pending, "blob_id")

    def scan(self, versions: DataFrame) -> None:
        """Scan pending (blob, rule version) pairs and record them, even if nothing is found."""
        text = F.col("text")
        findings_per_rule = [
            F.when(
                F.array_contains("rule_versions", rule.version)
                & text.rlike(rule.pattern),
                _find_matches(text, rule),
            ).otherwise(F.array().cast(_FINDINGS_SCHEMA))
            for rule in self.rules
        ]
        findings = F.concat(*findings_per_rule).alias("findings")
        self.table.append(
            self.unseen(versions).select("blob_id", "rule_versions", findings)
        )

    def findings(self, versions: DataFrame, *columns: str) -> DataFrame:
        """Return each scanned row's ``findings``, with its ``columns`` in a ``version`` struct.

        A finding has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point
        offsets. Findings are sorted by start, then by rule order. Findings from outdated rule
        versions are excluded.
        """
        flagged = _collect_per_blob(
            self.table.read().where(F.size("findings") > 0), "findings"
        )
        flagged = flagged.withColumn("findings", self._current(F.col("findings")))
        blob_refs = versions.select(
            F.struct(*columns).alias("version"), content_digest().alias("blob_id")
        )
        joined = join_group_aggregates(
            blob_refs,
            "blob_id",
            spread_by=F.col("version").cast("string"),
            refine=lambda blobs: blobs.join(flagged, "blob_id"),
            how="left",
        )
        return joined.select(
            "version", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(
        self,
        versions: DataFrame,
        marker: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret in the scanned rows with ``marker``, merging overlapping spans.

        If ``length_column`` exists, it is set to the new length in code points for redacted rows.
        """
        row = F.col("version")
        findings = F.col("findings")

        def replace_text(text: Column) -> Column:
            updated = row.withField("text", text)
            if length_column not in versions.columns:
                return updated
            length = F.length(text).cast(versions.schema[length_column].dataType)
            return updated.withField(length_column, length)

        redacted = let(_redact_findings(row["text"], findings, marker), replace_text)
        cleaned = F.when(F.size(findings) > 0, redacted).otherwise(row)
        return self.findings(versions, "*").select(F.inline(F.array(cleaned)))

    def _current(self, findings: Column) -> Column:
        rule_versions = F.lit([rule.version for rule in self.rules])
        kinds = F.lit([rule.kind for rule in self.rules])

        def to_sort_key(finding: Column) -> Column:
            rule_pos = (
                F.array_position(rule_versions, finding["version"])
                .cast("int")
                .alias("rule")
            )
            return F.struct(
                finding["start"].alias("start"), rule_pos, finding["end"].alias("end")
            )

        def resolve_kind(finding: Column) -> Column:
            kind = F.element_at(kinds, finding["rule"]).alias("kind")
            return F.struct(
                kind, finding["start"].alias("start"), finding["end"].alias("end")
            )

        current = F.filter(
            F.transform(findings, to_sort_key), lambda finding: finding["rule"] > 0
        )
        return F.transform(F.sort_array(current), resolve_kind)


def _collect_per_blob(ledger: DataFrame, column: str) -> DataFrame:
    """Concatenate the ``column`` arrays per blob. A blob has at most one row per rule version."""
    return ledger.groupBy("blob_id").agg(
        F.flatten(F.collect_list(column)).alias(column)
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Find all match spans, computing end offsets as prefix sums of gap and match lengths."""
    matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), n) for n in (0, rule.group)
    )
    segment_lengths = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def to_finding(end: Column, pair: Column) -> Column:
        start = (end - F.length(pair["match" if rule.whole_match else "secret"])).alias(
            "start"
        )
        finding = F.struct(
            start, end.alias("end"), F.lit(rule.version).alias("version")
        )
        return F.when(F.length(pair["secret"]) >= rule.least_length, finding)

    pairs = F.arrays_zip(matches.alias("match"), secrets.alias("secret"))
    return F.array_compact(F.zip_with(prefix_sums(segment_lengths), pairs, to_finding))


def _redact_findings(text: Column, findings: Column, marker: str) -> Column:
    """Replace the findings in ``text`` with ``marker``.

    With starts and ends sorted independently, the text to keep lies between each end and the next
    start, even when findings overlap.
    """
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(findings["start"], F.length(text))
    gaps = F.arrays_zip(gap_starts.alias("begin"), gap_ends.alias("stop"))
    valid_gaps = F.filter(gaps, lambda gap: gap["begin"] <= gap["stop"])

    def extract_gaps(chars: Column) -> Column:
        def slice_text(gap: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, gap["begin"] + 1, gap["stop"] - gap["begin"])
            )

        return F.transform(valid_gaps, slice_text)

    return F.concat_ws(marker, let(F.split(text, ""), extract_gaps))
