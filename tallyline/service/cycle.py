"""A reconciliation cycle: load new payments, then report and post those not found in any ledger."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyline.functions.clock import timestamp_ntz_lit
from tallyline.functions.columns import is_true
from tallyline.functions.payment import positional_tax_id, parse_timestamp
from tallyline.functions.text import key
from tallyline.operators import ingest, release
from tallyline.operators.matching import (
    prefilter_accounts,
    find_unreconciled,
    flag_recorded,
    prefilter_payment_ids,
)
from tallyline.operators.polls import get_failed_poll_updates, scan_payment_feed
from tallyline.operators.posting import (
    RECORDED,
    decide_postings,
    decide_requests,
    newest_first_order,
)
from tallyline.operators.repeats import (
    REPEATED,
    DedupPolicy,
    dedup_by_payment_id_or_values,
)
from tallyline.operators.report import (
    LISTED_COLUMNS,
    exclusion_reason,
    number_newest_first,
)
from tallyline.operators.resume import get_resume_point
from tallyline.plans.lookups import build_key_prefilter, only_absent, union_by_name
from tallyline.service import layout
from tallyline.service.outbox import write_alerts, write_report_mail
from tallyline.service.postings import FORCED, REQUESTED, write_postings
from tallyline.service.staging import (
    high_water_marks,
    read_loaded_rows,
    read_pending_rows,
    read_staging,
)
from tallyline.settings import Settings
from tallyline.sources.landing import LandingFolder
from tallyline.sources.pages import split_pages
from tallyline.sources.provider import Provider
from tallyline.sources.store import Run, Snapshot, Store, Table
from tallyline.sources.tables import Books

Pages = DataFrame | LandingFolder | Provider
Window = tuple[datetime, datetime]

LOOKBACK = timedelta(days=1)

# Tie-breakers for which row to post when a payment's rows share a timestamp. Rows loaded by the
# store have no row_id, so ordering by value keeps the choice independent of partitioning.
EXCLUDED_FIRST_ORDER = ("row_id", "tax_id", "amount", "reportable", "payment_id")
SMALLEST_ID_FIRST_ORDER = ("row_id", "tax_id", "amount", "payment_id", "reportable")

_VERDICT_TABLES = (layout.STAGED, layout.HELD, layout.REJECTED)
_VERDICTS = (ingest.ACCEPTED, ingest.HELD, ingest.REJECTED, ingest.DROPPED, REPEATED)


class IncompleteFetch(RuntimeError):
    """The provider did not return every page in the run's window."""


class LoadCountMismatch(RuntimeError):
    """A load's verdict counts do not sum to its input row count."""


@dataclass(frozen=True)
class Cycle:
    """The steps of a run. Their writes become visible atomically when the run commits.

    Steps can be combined freely, except that `examine` runs only once, after all staging.
    `newest_outside` is the row returned by `high_water_marks`, if computed for `books.staged`.
    """

    run: Run
    books: Books
    now: datetime
    settings: Settings = Settings()
    newest_outside: DataFrame | None = None

    def window(self, lookback: timedelta) -> Window:
        """Return the creation time range to load: the resume point minus `lookback`, up to now."""
        external = (
            self.books.staged if self.newest_outside is None else self.newest_outside
        )
        staged = read_loaded_rows(self.run.before, external)
        return (
            get_resume_point(staged, lookback, self.settings.feed).first().begins,
            self.now,
        )

    def fetch(self, provider: Provider, start: datetime, end: datetime) -> DataFrame:
        """Fetch the provider's records for a time window using parallel polls."""
        records = self._scan(provider, provider.polls(start, end))
        return self.run.keep(ingest.filter_window(records, start, end))

    def refetch(self, provider: Provider) -> DataFrame:
        """Retry the recorded failed polls and return any recovered records, in place of `fetch`."""
        failed_polls = self.run.before.read(layout.FAILED_POLLS)
        return self.run.keep(
            self._scan(provider, failed_polls.drop("resume_offset", "batch_id"))
        )

    def receive(self, pages: DataFrame, window: Window | None = None) -> DataFrame:
        """Parse raw pages once, quarantine malformed ones and return the records in the window."""
        metrics = Observation()
        # The observation also blocks filter pushdown, which would parse each record again.
        parsed = split_pages(pages.drop("window_begin", "window_end")).observe(
            metrics, F.count("reason").alias("n_bad")
        )
        parsed = self.run.keep(
            ingest.filter_window(parsed, *window) if window else parsed
        )
        if metrics.get.get("n_bad"):
            self._quarantine(parsed.where("reason IS NOT NULL"))
        return parsed.where("reason IS NULL").drop("body", "reason")

    def receive_landed(
        self, folder: LandingFolder, start: datetime, end: datetime
    ) -> DataFrame:
        """Run `receive` on a landing folder, skipping files known to predate the window."""
        spark = self.run.store.spark
        file_cols = ["file", "n_bytes"]
        manifest = self.run.before.read(layout.LANDED_FILES)
        is_stale = is_true(F.col("newest") < timestamp_ntz_lit(start))
        files_to_read = self.run.keep(
            folder.files(spark).join(manifest, file_cols, "left").where(~is_stale)
        )
        pages = folder.read(
            spark, [row.file for row in files_to_read.select("file").collect()]
        )
        records = self.receive(pages, (start, datetime.max))

        lower_bound = timestamp_ntz_lit(start - timedelta(microseconds=1))
        max_created_at = F.greatest(
            F.max(parse_timestamp("date_created")), lower_bound
        ).alias("newest")
        file_stats = (
            union_by_name(files_to_read.select(file_cols), records)
            .groupBy(file_cols)
            .agg(max_created_at)
        )
        self.run.append(
            layout.LANDED_FILES,
            file_stats.join(files_to_read.dropna(), file_cols, "anti"),
        )
        return ingest.filter_window(records, start, end).drop(*file_cols)

    def load(self, records: DataFrame, skip: DedupPolicy | None = None) -> None:
        """Stage, hold or reject the records, and queue alerts for the held ones.

        A single pass routes every row to its table, except transfers, which are deferred to the
        account check. Without a `skip` policy, records loaded by earlier runs are loaded again.
        """
        rules = self.settings.rules
        n_records = records.count()
        classified = ingest.assign_preliminary_verdicts(
            ingest.apply_row_rules(records, rules), rules
        )
        with_history = self._with_earlier_verdicts(classified, records, n_records, skip)
        verdict_counts, read_written = self._file(with_history, skip)
        if n_unchecked := verdict_counts.pop(ingest.UNCHECKED, 0):
            unchecked = read_written(layout.UNCHECKED)
            transfers = ingest.check_transfers(
                unchecked, self.books.accounts, n_unchecked
            )
            transfer_counts, read_written = self._file(transfers, skip)
            verdict_counts.update(
                {verdict: transfer_counts[verdict] for verdict in _VERDICTS}
            )
            self.run.discard(layout.UNCHECKED)

        if verdict_counts.total() != n_records:
            raise LoadCountMismatch(
                f"{n_records} records came in, but the verdicts are {verdict_counts}"
            )
        self.run.notes.setdefault("loaded", Counter()).update(verdict_counts)
        if verdict_counts[ingest.HELD]:
            write_alerts(
                self.run,
                read_written(layout.HELD),
                self.books.recipients,
                self.settings.mail,
            )

    def release_held(self, account_openings: DataFrame) -> None:
        """Stage or reject transfers held by earlier runs whose account has since been opened.

        `account_openings` is the account registry. Only the remaining transfers stay held.
        """
        _require_unexamined(self.run)
        if "released" in self.run.notes:
            return
        snapshot = self.run.before
        staged = union_by_name(
            read_loaded_rows(snapshot, self.books.staged), self.run.added(layout.STAGED)
        )
        decisions = self.run.keep(
            release.decide_releases(
                snapshot.read(layout.HELD), staged, account_openings, self.now
            )
        )
        outcome_counts = self.run.notes["released"] = dict(
            decisions.groupBy("outcome").count().collect()
        )
        if outcome_counts.keys() - {release.STILL_HELD}:
            outcome = F.col("outcome")
            verdict = F.when(outcome == release.RELEASED, ingest.ACCEPTED).otherwise(
                outcome
            )
            to_route = decisions.where(outcome.isin(release.RELEASED, ingest.REJECTED))
            append_staged(self.run, to_route.withColumn("verdict", verdict), self.now)
            self.run.append(
                layout.RELEASES, decisions.where(outcome != release.STILL_HELD)
            )
            self.run.replace(
                layout.HELD, decisions.where(outcome == release.STILL_HELD)
            )

    def examine(
        self, *, report: bool, force: bool, ties: Sequence[str] = EXCLUDED_FIRST_ORDER
    ) -> None:
        """Reconcile all pending rows, then report or post the missing ones from the same snapshot.

        If `report` and `force` are both false, the rows stay pending.
        """
        if not (report or force):
            return
        _require_unexamined(self.run)
        pending, n_pending = self._pending()
        is_missing = ~F.col("recorded")
        in_report = is_missing & F.col("reportable")
        metrics = Observation()
        flagged = (
            flag_recorded(
                pending,
                prefilter_payment_ids(pending, *self._ledgers(), n_rows=n_pending),
            )
            .withColumn("reported", is_missing if force else in_report)
            .observe(
                metrics,
                F.count("*").alias("pending"),
                F.count_if(is_missing).alias("missing"),
                F.count_if(in_report).alias("in_report"),
            )
        )
        unrecorded = self.run.append(layout.EXAMINED, flagged).where(is_missing)
        counts = self.run.notes[layout.EXAMINED.name] = metrics.get
        should_report = report and counts.get("in_report")
        should_post = force and counts.get("missing")

        if should_report and should_post:
            # Materialize once, or the two steps would scan all flagged rows five times in total.
            unrecorded = self.run.keep(unrecorded)
        if should_report:
            report_lines = number_newest_first(
                unrecorded.where("reportable"), "row_key"
            )
            stored_report = self.run.append(layout.REPORT, report_lines)
            write_report_mail(
                self.run, stored_report, self.books.recipients, self.settings.mail
            )
        if should_post:
            self._post(unrecorded, counts["missing"], ties)

    def retry_refused(self) -> None:
        """Retry posting payments that earlier runs found missing and that are still unreconciled.

        Rows without a payment id are skipped, since there is no way to tell if they were posted.
        """
        staged = read_staging(self.run.before, self.books.staged)
        previously_missing = staged.where(
            "processed AND reported AND payment_id IS NOT NULL"
        )
        unreconciled = find_unreconciled(
            self._for_review(previously_missing), *self._ledgers()
        )
        unreconciled, n_unreconciled = self.run.keep_counted(unreconciled)
        self._post(
            unreconciled.withColumn("recorded", F.lit(False)),
            n_unreconciled,
            EXCLUDED_FIRST_ORDER,
        )

    def post_requests(self, requests: DataFrame) -> None:
        """Process unanswered posting requests from staff.

        The duplicate check covers the main ledger and stored postings, but not the clinic ledger.
        """
        new_requests = requests.join(
            self.run.read(layout.ANSWERED_REQUESTS), "request_id", "anti"
        )
        accounts = prefilter_accounts(requests, self.books.accounts)
        recorded_ids = prefilter_payment_ids(
            requests, self.books.ledger, self.run.read(layout.POSTINGS)
        )
        decisions = self.run.append(
            layout.ANSWERED_REQUESTS,
            decide_requests(new_requests, accounts, recorded_ids),
        )
        with_created_at = decisions.withColumnRenamed("paid_at", "created_at")
        write_postings(self.run, with_created_at, REQUESTED, "request_id")

    def _scan(self, provider: Provider, polls: DataFrame) -> DataFrame:
        feed = self.settings.feed
        polls = self.run.keep(polls)
        scan = scan_payment_feed(polls, provider.pages, feed.page_size)
        n_failed = self.run.notes["failed_polls"] = scan.failed_polls.count()
        if n_failed and not feed.list_failed_polls:
            raise IncompleteFetch(
                f"{n_failed} polls of batch {self.run.batch_id} broke off"
            )
        if n_failed or self.run.before.has(layout.FAILED_POLLS):
            previous_failures = self.run.before.read(layout.FAILED_POLLS)
            updates = get_failed_poll_updates(
                previous_failures, polls, scan.failed_polls
            )
            self.run.upsert(
                layout.FAILED_POLLS, updates, delete=F.isnull("resume_offset")
            )
        self._quarantine(scan.bad_pages)
        return scan.records

    def _quarantine(self, bad_pages: DataFrame) -> None:
        """Store malformed responses, skipping those an earlier run stored for the same request."""
        if self.run.before.has(layout.BAD_PAGES):
            response_key = F.struct("poll_id", "page_offset", F.sha2("body", 256))
            existing = self.run.before.read(
                layout.BAD_PAGES, narrow=build_key_prefilter(bad_pages, "poll_id")
            )
            bad_pages = only_absent(
                bad_pages,
                existing.select(response_key.alias("seen")),
                seen=response_key,
            )
        self.run.route(
            bad_pages.select(layout.BAD_PAGES.names), F.lit(layout.BAD_PAGES.name)
        )

    def _with_earlier_verdicts(
        self,
        classified: DataFrame,
        records: DataFrame,
        n_records: int,
        skip: DedupPolicy | None,
    ) -> DataFrame:
        snapshot = self.run.before
        external = self.books.staged
        if (
            skip is None
            or external is None
            and not any(map(snapshot.has, _VERDICT_TABLES))
        ):
            return classified.withColumn("seen_as", F.lit(None).cast("int"))
        sources = [(table.name, snapshot.read(table)) for table in _VERDICT_TABLES]
        sources += [] if external is None else [(ingest.ACCEPTED, external)]
        incoming = records.withColumnRenamed("id", "payment_id")
        prefilter = build_key_prefilter(incoming, key("payment_id"), n_rows=n_records)
        history = prefilter(
            union_by_name(
                *(df.withColumn("verdict", F.lit(name)) for name, df in sources)
            )
        )
        return skip.recall(classified, history)

    def _file(
        self, classified: DataFrame, skip: DedupPolicy | None
    ) -> tuple[Counter, Callable[[Table], DataFrame]]:
        """Write all but dropped and duplicate rows. Return verdict counts and an output reader."""
        if skip is not None:
            classified = skip.mark(classified)
        verdict, metrics = F.col("verdict"), Observation()
        count_exprs = (
            F.count_if(verdict == name).alias(name)
            for name in (*_VERDICTS, ingest.UNCHECKED)
        )
        to_write = classified.observe(metrics, *count_exprs).where(
            ~verdict.isin(ingest.DROPPED, REPEATED)
        )
        read_written = append_staged(self.run, to_write, self.now, "seen_as")
        return Counter(metrics.get), read_written

    def _pending(self) -> tuple[DataFrame, int | None]:
        """Return the rows awaiting reconciliation and their count, if known.

        The rows are materialized only if finding them requires a join with EXAMINED. For a plain
        scan, re-reading the ids is cheaper than writing the rows.
        """
        snapshot = self.run.before
        external = self.books.staged
        backlog = read_pending_rows(snapshot, external)
        pending = self._for_review(
            union_by_name(backlog, self.run.added(layout.STAGED))
        )
        if external is not None and snapshot.has(layout.EXAMINED):
            return self.run.keep_counted(pending)
        return pending, None

    def _for_review(self, staged: DataFrame) -> DataFrame:
        return staged.select(
            "row_key",
            *LISTED_COLUMNS,
            positional_tax_id().alias("metadata_tax_id"),
            exclusion_reason(self.settings.rules).isNull().alias("reportable"),
        )

    def _post(
        self, candidates: DataFrame, n_candidates: int, ties: Sequence[str]
    ) -> None:
        accounts = prefilter_accounts(candidates, self.books.accounts, n_candidates)
        decisions = decide_postings(
            candidates, accounts, "row_key", newest_first_order(*ties)
        )
        write_postings(
            self.run, self.run.append(layout.DECISIONS, decisions), FORCED, "row_key"
        )

    def _ledgers(self) -> tuple[DataFrame, ...]:
        # Include earlier postings, since accounting may not have recorded them yet.
        return (
            self.books.ledger,
            self.books.clinic_ledger,
            self.run.read(layout.POSTINGS),
        )


def append_staged(
    run: Run, classified: DataFrame, now: datetime, *extra_cols: str
) -> Callable[[Table], DataFrame]:
    """Add a row key and ingestion time to each payment and route it to its verdict's table."""
    _require_unexamined(run)
    projected = classified.select(*layout.REJECTED.names, "verdict", *extra_cols)
    with_metadata = ingest.add_batch_metadata(projected, run.batch_id, now)
    return run.route(
        ingest.assign_row_keys(with_metadata, run.key_prefix()), F.col("verdict")
    )


@contextmanager
def open_cycle(
    store: Store,
    books: Books,
    now: datetime | None = None,
    settings: Settings = Settings(),
    batch_id: int | None = None,
) -> Iterator[Cycle]:
    """Open the batch after the latest staged or stored one, or pass `batch_id` to retry a batch."""
    external_watermark = None
    if batch_id is None and books.staged is not None:
        external_batch_id, external_watermark = high_water_marks(books.staged)
        latest_batches = (external_batch_id, store.snapshot().last_batch())
        batch_id = (
            max((batch for batch in latest_batches if batch is not None), default=0) + 1
        )
    with store.run(batch_id, compact=layout.CYCLE_INPUT_TABLES) as run:
        yield Cycle(
            run, books, settings.feed.wall_time(now), settings, external_watermark
        )


def reconcile_increment(
    store: Store,
    feed: Pages,
    books: Books,
    *,
    now: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    report: bool = True,
    force: bool = False,
    refetch: bool = False,
    settings: Settings = Settings(),
) -> int:
    """Run a full cycle on pages from a DataFrame, landing folder or provider; return the batch id.

    The lookback catches payments that were approved after newer ones had been staged. Records
    fetched again are deduplicated by id, falling back to their values, so nothing is stored,
    alerted on or posted twice. With `refetch`, the cycle retries all recorded failed polls,
    regardless of age, instead of fetching its own window.
    """
    if refetch and not isinstance(feed, Provider):
        raise ValueError("only a provider can be asked for the failed polls")
    with open_cycle(store, books, now, settings) as cycle:
        window = cycle.window(lookback)
        if isinstance(feed, Provider):
            records = cycle.refetch(feed) if refetch else cycle.fetch(feed, *window)
        elif isinstance(feed, LandingFolder):
            records = cycle.receive_landed(feed, *window)
        else:
            records = cycle.receive(feed, window)
        cycle.load(records, skip=dedup_by_payment_id_or_values())
        cycle.examine(report=report, force=force)
        return cycle.run.batch_id


def read_outcomes(snapshot: Snapshot, after: int | None = None) -> DataFrame:
    """Return the outcome and `in_report` flag of each row examined by a run with `force` set."""
    recorded = snapshot.read(layout.EXAMINED, after).where("recorded")
    decisions = snapshot.read(layout.DECISIONS, after)
    in_report = F.col("reportable") & (F.col("outcome") != RECORDED)
    return union_by_name(
        recorded.withColumn("outcome", F.lit(RECORDED)), decisions
    ).select(
        "row_key", *LISTED_COLUMNS, in_report.alias("in_report"), "outcome", "batch_id"
    )


def _require_unexamined(run: Run) -> None:
    # Later runs assume that `examine` processed every row in its own batch exactly once.
    if layout.EXAMINED.name in run.notes:
        raise RuntimeError(f"batch {run.batch_id} has been examined already")
