"""Host scan records: address validation, quarantine and the latest-record snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostlens.session import settle

# Four dot-separated groups of one to three decimal digits; ``\z`` also rejects a trailing newline.
IPV4_SHAPE = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z"


def valid_ipv4(col: Column) -> Column:
    """True when ``col`` is four dot-separated decimal numbers from 0 to 255; never NULL."""
    octets_in_range = F.forall(F.split(col, r"\."), lambda p: p.cast("int") <= 255)
    return F.coalesce(col.rlike(IPV4_SHAPE) & octets_in_range, F.lit(False))


def split_valid_addresses(hosts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(good, quarantined)`` rows by the validity of ``host_identifier.ipv4``."""
    ok = valid_ipv4(F.col("host_identifier.ipv4"))
    return hosts.where(ok), hosts.where(~ok)


# What decides between different records of an address with the same refresh time: for each of these groups
# of columns in turn, the number of non-NULL fields, then a hash of the values.
TIE_COLUMNS = (("location", "autonomous_system", "operating_system"), ("ports_list",), ("services",))
RECORD_ORDER = "_record_order"


def completeness(df: DataFrame, columns: Sequence[str]) -> Column:
    """Number of non-NULL fields of a row: each field of a top-level struct, and each other column."""
    total = F.lit(0)
    for name in columns:
        kind = df.schema[name].dataType
        fields = [F.col(name)[f.name] for f in kind.fields] if isinstance(kind, StructType) else [F.col(name)]
        for field in fields:
            total = total + field.isNotNull().cast("int")
    return total


def record_order(df: DataFrame) -> Column:
    """What ranks the rows of a key that are equally late: the greatest wins.

    Host records are compared by TIE_COLUMNS. A later group only matters when all values of the earlier
    ones are equal, so jobs that read fewer groups still keep the same record as the others.
    Rows of other tables are compared by all their columns.
    """
    groups = [g for g in TIE_COLUMNS if all(c in df.columns for c in g)] or [tuple(df.columns)]
    return F.struct(*[part for i, group in enumerate(groups)
                      for part in (completeness(df, group).alias(f"complete_{i}"), F.xxhash64(*group).alias(f"hash_{i}"))])


def latest_records(rows: DataFrame, key: str | Sequence[str] = "host_identifier.ipv4",
                   order: str = "last_updated_at") -> DataFrame:
    """Keep one row per key: the latest by ``order``, and among those the first by :func:`record_order`
    (or by the RECORD_ORDER column, when the rows carry one).

    Exact repeats collapse.  ``row_number() <= 1`` lets Spark trim each partition to one row per key before the
    shuffle (a partial WindowGroupLimit), so a heavily repeated address costs no more than a single row downstream.
    Project the columns a job needs before calling this: the window then reads only those.
    """
    tie = F.col(RECORD_ORDER) if RECORD_ORDER in rows.columns else record_order(rows)
    w = Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(F.col(order).desc(), tie.desc())
    return (rows.withColumn("_latest_rank", F.row_number().over(w))
            .where(F.col("_latest_rank") == 1).drop("_latest_rank"))


# Largest number of addresses broadcast to pick out the rows of rescanned addresses.
MAX_BROADCAST_ADDRESSES = 5_000_000


def latest_scans(hosts: DataFrame) -> DataFrame:
    """The latest record of each address, as :func:`latest_records` chooses it.

    Addresses with several rows are found by a narrow count, and only their records are shuffled and sorted to be
    ranked; the others stay where they are read. With more than :data:`MAX_BROADCAST_ADDRESSES` such addresses, all
    records are ranked.
    """
    address = F.col("host_identifier.ipv4")
    repeated = settle(hosts.groupBy(address.alias("_ipv4")).agg(F.count(F.lit(1)).alias("_rows"))
                      .where(F.col("_rows") >= 2).select("_ipv4"))
    if repeated.count() > MAX_BROADCAST_ADDRESSES:
        return latest_records(hosts)
    repeated, same = F.broadcast(repeated), address == F.col("_ipv4")
    return hosts.join(repeated, same, "left_anti").unionByName(latest_records(hosts.join(repeated, same, "left_semi")))


def snapshot(hosts: DataFrame, *columns: str, derive: dict[str, Column] | None = None,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """The host snapshot: valid addresses only, latest record per address.

    ``columns`` restricts the top-level host columns carried along (address and
    refresh time are always kept); with none given every column is kept.

    With ``derive`` (name -> expression over the raw record), the per-record
    measures are computed before the per-address shuffle and only they, the
    ``carry`` columns, address and refresh time travel through it: a job that
    needs counts over the nested services then never shuffles the services
    themselves.  The record of an address is the same one in every case (see :func:`record_order`).
    """
    keep = ["host_identifier", "last_updated_at", *(columns or [c for c in hosts.columns])]
    last = max((i for i, group in enumerate(TIE_COLUMNS) for c in group if c in keep), default=-1)
    read = list(dict.fromkeys([*keep, *[c for group in TIE_COLUMNS[:last + 1] for c in group]]))
    good, _ = split_valid_addresses(hosts.select(*read))
    out = dict.fromkeys(keep if derive is None else ["host_identifier", "last_updated_at", *carry])
    measures = [expr.alias(name) for name, expr in (derive or {}).items()]
    return latest_scans(good.select(*out, *measures, record_order(good).alias(RECORD_ORDER))).drop(RECORD_ORDER)


def cohort_flag(cohort_asn: int) -> Column:
    """True for cohort hosts, False for other known networks, NULL when the network is unknown."""
    return F.col("autonomous_system.asn") == F.lit(cohort_asn)


def with_sides(df: DataFrame, cohort_asn: int, sides: tuple[str, ...] = ("cohort", "all"),
               name: str = "side") -> DataFrame:
    """Tag each row with the comparison sides it belongs to, one output row per side.

    ``cohort``: asn equals ``cohort_asn``; ``all``: every row; ``rest``: a known
    asn other than the cohort's (NULL asn is in neither cohort nor rest).  The
    expansion is narrow (no shuffle) and is followed by partial aggregation,
    so comparing sides costs one pass over the data.
    """
    is_cohort = cohort_flag(cohort_asn)
    members = []
    for side in sides:
        if side == "cohort":
            members.append(F.when(is_cohort, F.lit("cohort")))
        elif side == "all":
            members.append(F.lit("all"))
        elif side == "rest":
            members.append(F.when(~is_cohort, F.lit("rest")))
        else:
            raise ValueError(f"unknown side {side!r}")
    tags = F.filter(F.array(*members), lambda s: s.isNotNull())
    return df.withColumn(name, F.explode(tags))
