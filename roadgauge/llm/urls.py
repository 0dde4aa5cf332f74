"""URL allowlists and blocklists, stored as sorted arrays of digests.

Spark normalises the rules and sorts them by their 64-bit xxhash. The result is written as Arrow
files to the shared directory. Executors memory-map their copies, so all workers on a machine share
the same pages and nothing is parsed. Each URL is expanded into the few candidate rules that could
match it. Their digests are looked up by binary search, and each hit is verified against the stored
string to rule out hash collisions. URLs are never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.llm.arrays import concat_ranges, run_start_mask
from roadgauge.llm.frames import unique_column_name, with_struct_fields, workspace
from roadgauge.operators.joins import estimate_memory_bytes
from roadgauge.sources import filesystem
from roadgauge.sources.scratch import get_intermediate_dir, materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleIndex:
    """The index files of a rule list, and the metadata used to generate candidate rules."""

    files: tuple[str, ...]
    max_labels: int
    path_lengths: tuple[int, ...]
    digest: Callable[[Column], Column]


def build_rule_index(
    rules: DataFrame,
    file_bytes: int = 64 << 20,
    max_bytes: int = 8 << 30,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> RuleIndex:
    """Index rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) for this session.

    A null path matches all paths, and a missing leading slash is added. Rules without a host or
    verdict are ignored, and ``block`` takes precedence among duplicates. The index is written one
    file of about ``file_bytes`` at a time. Every executor keeps a copy on local disk, so a list
    larger than ``max_bytes`` raises ``ValueError``.
    """
    spark = rules.sparkSession
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    deduplicated_df = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin("allow", "block"))
        .groupBy(_lower_ascii(F.col("host")).alias("host"), path.alias("path"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )
    with workspace(spark):
        deduplicated_df = materialize(deduplicated_df)
        size_bytes = estimate_memory_bytes(deduplicated_df)
        if size_bytes > max_bytes:
            raise ValueError(
                f"the rules take {size_bytes} bytes, which is over the limit of {max_bytes}"
            )
        max_labels, path_lengths = deduplicated_df.agg(
            F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
        ).first()

        rule = F.concat("host", "path")
        entries = deduplicated_df.select(
            digest(rule).alias("digest"), rule.alias("rule"), "blocks"
        )
        num_shards = max(math.ceil(size_bytes / file_bytes), 1)
        files = tuple(
            _distribute_arrow_file(
                entries.filter(F.pmod("digest", F.lit(num_shards)) == shard_id).orderBy(
                    "digest"
                )
            )
            for shard_id in range(num_shards)
        )
    return RuleIndex(files, max_labels or 1, tuple(sorted(path_lengths)), digest)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is lowercased; the path ends before ``?`` or ``#``. A
    rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    wins, with ties going to the longer host. If none matches, the rule is null and the verdict is
    ``default``. A null URL or one without ``://`` has an empty host and path. Rows are classified
    independently, so ids and duplicate rows do not affect the result.
    """
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    pages = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    files = index.files

    @F.arrow_udf("rule string, verdict string")
    def match_rules_udf(probes: pa.Array) -> pa.Array:
        readers = [
            pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))) for name in files
        ]
        return _match_longest_rules(
            probes, [reader.get_batch(0) for reader in readers], default
        )

    probes_col = unique_column_name(pages, "probes")
    pages = with_struct_fields(
        pages, F.struct(_probes(F.col("host"), F.col("path"), index).alias(probes_col))
    )
    return with_struct_fields(pages, match_rules_udf(probes_col)).drop(probes_col)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _distribute_arrow_file(entries: DataFrame) -> str:
    """Write rows to a single-batch Arrow file and distribute it to current and future executors."""
    spark = entries.sparkSession
    table = entries.toArrow()
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    file_name = f"url-rules-{filesystem.generate_unique_name()}.arrow"
    fs, hadoop_path = filesystem.resolve_hadoop_path(
        spark, f"{get_intermediate_dir(spark)}/{file_name}"
    )
    path = fs.makeQualified(hadoop_path).toString()
    filesystem.write_bytes_atomic(spark, path, sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(path)
    return file_name


def _probes(host: Column, path: Column, index: RuleIndex) -> Column:
    """Return every candidate rule for a URL with its digest, ordered by longest host first."""
    max_labels = F.least(F.size(F.split(host, r"\.")), F.lit(index.max_labels))
    path_lengths = F.lit(list(index.path_lengths)).cast("array<int>")
    path_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))

    def build_probe(num_labels: Column, length: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -num_labels)
        rule = F.concat(domain, F.left(path, length))
        return F.struct(rule.alias("rule"), index.digest(rule).alias("digest"))

    def build_domain_probes(num_labels: Column) -> Column:
        return F.transform(path_lengths, lambda length: build_probe(num_labels, length))

    return F.flatten(F.transform(F.sequence(max_labels, F.lit(1)), build_domain_probes))


def _match_longest_rules(
    probes: pa.Array, shards: list[pa.RecordBatch], default: str
) -> pa.Array:
    rules, digests = probes.flatten().flatten()
    digests = digests.to_numpy()
    row_indices = pc.list_parent_indices(probes).to_numpy()
    is_match, is_blocked = np.zeros((2, len(digests)), bool)
    for shard_id, shard in enumerate(shards):
        probe_indices = np.flatnonzero(digests % len(shards) == shard_id)
        shard_digests = shard["digest"].to_numpy()
        hit_starts = np.searchsorted(shard_digests, digests[probe_indices], "left")
        hit_counts = (
            np.searchsorted(shard_digests, digests[probe_indices], "right") - hit_starts
        )
        probe_indices = np.repeat(probe_indices, hit_counts)
        hits = shard.take(concat_ranges(hit_starts, hit_counts))
        is_verified = np.asarray(pc.equal(hits["rule"], rules.take(probe_indices)))
        is_match[probe_indices[is_verified]] = True
        is_blocked[probe_indices[is_verified]] = np.asarray(hits["blocks"])[is_verified]

    matches = np.flatnonzero(is_match)
    rule_lengths = pc.utf8_length(rules.take(matches)).to_numpy()
    matches = matches[np.lexsort((-rule_lengths, row_indices[matches]))]
    longest_matches = matches[run_start_mask(row_indices[matches])]
    match_by_row = np.full(len(probes), -1)
    match_by_row[row_indices[longest_matches]] = longest_matches
    match_by_row = pa.array(match_by_row, mask=match_by_row < 0)
    verdicts = pc.if_else(
        pa.array(is_blocked).take(match_by_row), "block", "allow"
    ).fill_null(default)
    return pa.StructArray.from_arrays(
        [rules.take(match_by_row), verdicts], ["rule", "verdict"]
    )
