"""Account reads and upserts by holder, and point-in-time account lookups for requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhall.functions.expressions import MONEY, union_by_name
from tallyhall.operators.accounts import (
    REPORTED_ACCOUNTS,
    build_initial_accounts,
    reported_accounts,
)
from tallyhall.relational.timeline import Timeline, running_max
from tallyhall.sources.journal import Journal, Table
from tallyhall.sources.ranges import HIGH_WATER_MARK_SCHEMA, HighWaterMark, split_log
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import cached

LOOKUPS = Table(
    "lookups",
    f"seq bigint, holder string, symbol string, account_seq bigint, cash {MONEY}, account_value {MONEY}, "
    "position_count bigint, position_shares bigint",
)
_LOGS = Table("logs", HIGH_WATER_MARK_SCHEMA)
_REPLAYED = Table("replayed", "through bigint")

_TS_MICROS = "unix_micros(ts)"

# The account fields a lookup returns. The version comes first, so the maximum struct is the latest state.
_ACCOUNT_SUMMARY = f"""struct({REPORTED_ACCOUNTS.version} AS version, seq, cash, account_value,
    transform(positions, p -> struct(p.symbol AS symbol, p.shares AS shares)) AS positions) AS account"""


class AccountStore:
    """A single-writer store of accounts at ``path``.

    An operation's I/O scales with the number of holders it touches rather than the size of the store,
    apart from occasional compaction of similarly sized files. Commits are atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self.journal = Journal(spark, path)

    def open(self, deposits: DataFrame) -> None:
        """Reset the store and create an initial account for each ``holder`` and ``deposit``."""
        self.journal = Journal(self._spark, self._folder, afresh=True)
        self.journal.commit({REPORTED_ACCOUNTS: build_initial_accounts(deposits)})

    def fetch(self, holders: DataFrame) -> DataFrame:
        """Return the full accounts for the keys in the ``holder`` column, omitting holders with no account."""
        return self.journal.read(REPORTED_ACCOUNTS, among=holders.select("holder"))

    def get(self, holder: str) -> Row | None:
        """Return a holder's full account, or None if it does not exist."""
        return self.fetch(
            self._spark.sql("SELECT :name AS holder", {"name": holder})
        ).first()

    def put(self, snapshot: Mapping) -> bool:
        """Upsert one account unless a snapshot with the same or a higher seq is stored; return True if written.

        ``snapshot`` has ``holder``, ``seq``, ``cash``, ``account_value``, ``account_gain`` and ``positions``.
        """
        snapshots = self._spark.createDataFrame(
            [dict(snapshot)], SCHEMAS["account_snapshots"]
        ).coalesce(1)
        with cached(_get_account_updates(snapshots, self.fetch(snapshots))) as updates:
            if updates.isEmpty():
                return False
            self.journal.commit({REPORTED_ACCOUNTS: updates})
        return True

    def replay(
        self,
        deposits: DataFrame,
        requests: DataFrame,
        snapshots: DataFrame,
        num_batches: int,
    ) -> DataFrame:
        """Replay both logs by ts in ``num_batches`` batches and return each request with its point-in-time account.

        Requests precede snapshots with the same ts. A rerun resumes after the last committed batch. If a
        late row has arrived behind the previous high-water mark, the replay restarts from ``deposits``.
        """
        events = union_by_name(
            requests.selectExpr("seq", "ts"), snapshots.selectExpr("~seq AS seq", "ts")
        )
        boundaries, high_water_mark, is_append_only = split_log(
            events,
            num_batches,
            HighWaterMark(*self.journal.newest(_LOGS).first() or ()),
            _TS_MICROS,
        )
        if self.journal.is_empty or not is_append_only:
            self.open(deposits)
        (checkpoint,) = self.journal.newest(_REPLAYED).first() or (None,)
        for end in (
            end for end in boundaries if checkpoint is None or end > checkpoint
        ):
            in_batch = (
                f"ts <= timestamp_micros({end}L)"
                + f" AND ts > timestamp_micros({checkpoint}L)"
                * (checkpoint is not None)
            )
            progress = {
                _LOGS: high_water_mark.as_row(self._spark),
                _REPLAYED: self._spark.sql(f"SELECT {end}L AS through"),
            }
            self._serve(requests.filter(in_batch), snapshots.filter(in_batch), progress)
            checkpoint = end
        return self.journal.read(LOOKUPS)

    def _serve(
        self,
        requests: DataFrame,
        snapshots: DataFrame,
        progress: dict[Table, DataFrame],
    ) -> None:
        with cached(
            self.fetch(
                union_by_name(requests.select("holder"), snapshots.select("holder"))
            )
        ) as accounts:
            lookups = lookup_accounts_as_of(requests, snapshots, accounts)
            updates = _get_account_updates(snapshots, accounts)
            self.journal.commit(
                {LOOKUPS: lookups, REPORTED_ACCOUNTS: updates, **progress}
            )


def lookup_accounts_as_of(
    requests: DataFrame, snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Match each request to its holder's highest-seq snapshot before its ts, falling back to the stored account.

    Uses a running maximum instead of a join to avoid a request-by-snapshot row explosion on hot keys.
    """
    request_events = requests.selectExpr(
        "holder", "seq", "symbol", f"{_TS_MICROS} AS moment", "1L AS kind"
    )
    tagged_snapshots = snapshots.selectExpr("*", "'snapshot' AS origin")
    events = union_by_name(
        request_events,
        tagged_snapshots.selectExpr(
            "holder", "seq", f"{_TS_MICROS} AS moment", "2L AS kind", _ACCOUNT_SUMMARY
        ),
    )
    initial_states = accounts.selectExpr(
        "holder", "seq", f"{-(2**63)}L AS moment", "0L AS kind", _ACCOUNT_SUMMARY
    )
    timeline = Timeline.of(events, ["holder"], ["moment", "kind", "seq"])
    shares_expr = "aggregate(filter(account.positions, p -> p.symbol = symbol).shares, 0L, (sum, n) -> sum + coalesce(n, 0))"
    lookups = timeline.running(
        union_by_name(events, initial_states), account=running_max("account")
    ).filter("kind = 1")
    return lookups.selectExpr(
        "seq",
        "holder",
        "symbol",
        "account.seq AS account_seq",
        "account.cash",
        "account.account_value",
        "bigint(array_size(account.positions)) AS position_count",
        f"{shares_expr} AS position_shares",
    )


def _get_account_updates(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the accounts from ``snapshots`` that are not yet stored or are newer than the stored version."""
    stored_versions = accounts.selectExpr(
        "holder", f"{REPORTED_ACCOUNTS.version} AS stored"
    )
    joined = reported_accounts(snapshots).join(stored_versions, "holder", "left")
    return joined.filter(
        f"stored IS NULL OR {REPORTED_ACCOUNTS.version} > stored"
    ).drop("stored")
