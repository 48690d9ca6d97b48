"""Apply receipts and sales to stock in order, refusing sales that would oversell.

This is not a running sum: a refused sale changes nothing, so it changes which
later sales succeed. From stock 0 the moves +5, -8, -3 end at 2, where a sum
gives -6. Each product's requests must be folded in ``seq`` order.

Skew-safe plan
--------------
One product may hold a large share of all requests, so requests are never
gathered per product, and the fold needs a single shuffle:

1. Each catalogue row becomes a marker carrying the product's stored stock,
   id and name, with a ``seq`` below every request. Markers and requests are
   range-partitioned together on ``(product_uuid, seq)`` and sorted within
   each partition, so a product's marker arrives just before its requests
   (a merge join done by the sort) and repeated deliveries of a request sit
   next to each other and are dropped on the fly. A hot product is cut into
   consecutive *slices*, one per partition it spans; every other product lies
   whole in one partition. Adaptive execution sizes the partitions, and the
   slicing is frozen with a checkpoint so a retried task sees the same slices.
2. One pass folds every slice whose entry stock is known: a product's first
   slice starts from its marker. The first run of a partition without a
   marker (a product continued from the previous partition, or one missing
   from the catalogue) instead writes its rows with stock relative to its
   unknown entry, and a summary: its row count, its net change ``net``, the units
   ``received`` and ``need``, the lowest entry stock at which none of its sales fails. The
   last product of each partition reports its exit stock.
3. Summaries exist only at partition boundaries, at most two per partition
   (one row per partition of about the advisory partition size, not one per
   request). The driver chains them: a
   continuing slice enters with the exit of the slice before it. A slice
   entered with at least ``need`` units refuses nothing, so its rows are its
   relative stock plus the entry, and its exit is ``entry + net``.
4. A slice entered with less refuses sales, and its exit depends on which. Where
   other slices follow it, a second pass works out for it and for them how every possible
   entry stock leads to an exit (``ExitMap``), all at once. The driver then knows all entries.
5. A last pass folds the slices that refuse sales. So there are three passes at most, however many
   slices refuse sales. Settled entries reach the tasks as rows joined to their slices.

Within a slice the fold is vectorised when the entry covers ``need`` (every
outcome then follows from a cumulative sum) and a plain loop otherwise.
"""

from __future__ import annotations

import logging
import time
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ranking import freeze_slices, range_slices
from tallyspark.session import cut_lineage, ensure_spark_checkpoint

log = logging.getLogger(__name__)

OK = "ok"
INSUFFICIENT = "insufficient_stock"
INVALID = "invalid_quantity"
NOT_FOUND = "not_found"
MARKER_SEQ = -(2 ** 63)

PASS_OUTPUT = ("kind string, product_uuid string, seq long, status string, stock_after long, "
               "stock_before long, added int, sold int, date date, remarks string, slice int, "
               "known boolean, n long, net long, need long, received long, exit_stock long, "
               "product_id string, product_name string")
PASS_COLUMNS = [c.split()[0] for c in PASS_OUTPUT.split(", ")]
ENTRY_SCHEMA = ("product_uuid string, slice int, _entry_stock long, _entry_known boolean, "
                "_entry_pid string, _entry_pname string")
RESULT_COLUMNS = ["product_uuid", "seq", "status", "stock_after", "stock_before", "added", "sold",
                  "date", "remarks", "product_id", "product_name"]


def fold_run(added: np.ndarray, sold: np.ndarray, valid: np.ndarray,
             entry: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Fold consecutive requests of one product from ``entry``.

    Invalid requests change nothing. Returns the applied flags (valid and
    not refused), the stock after each request and the exit stock.
    """
    delta = np.where(valid, added - sold, 0)
    cum = np.cumsum(delta)
    if len(cum) == 0:
        return np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64), entry
    need = max(0, int(-cum.min()))
    if entry >= need:
        after = entry + cum
        return valid.copy(), after, int(after[-1])
    applied = np.zeros(len(added), dtype=bool)
    after = np.empty(len(added), dtype=np.int64)
    s = entry
    for i, (a, b, v) in enumerate(zip(added.tolist(), sold.tolist(), valid.tolist())):
        if v and (a > 0 or b <= s):
            s += a - b
            applied[i] = True
        after[i] = s
    return applied, after, s


class _Run:
    """The product run being read, carried across Arrow batches."""

    def __init__(self, product: str, slice_no: int, mode: str, known: bool = False,
                 stock: int = 0, pid=None, pname=None):
        self.product = product
        self.slice_no = slice_no
        self.mode = mode            # "fold" or "relative"
        self.known = known
        self.stock = stock          # fold: stock after the last request; relative: net so far
        self.pid = pid
        self.pname = pname
        self.last_seq = MARKER_SEQ
        self.n = 0
        self.low = 0                # relative: lowest running net change, 0 included
        self.received = 0           # relative: units of all receipts


def _marker_row(kind: str, run: _Run, **values) -> dict:
    row = dict.fromkeys(PASS_COLUMNS)
    row.update(kind=kind, product_uuid=run.product, slice=run.slice_no, known=run.known,
               product_id=run.pid, product_name=run.pname)
    row.update(values)
    return row


def _pending(run: _Run) -> dict:
    return _marker_row("pending", run, n=run.n, net=run.stock, need=max(0, -run.low),
                       received=run.received)


def _typed(df: pd.DataFrame) -> pd.DataFrame:
    return df.reindex(columns=PASS_COLUMNS).astype({
        "seq": "Int64", "stock_after": "Int64", "stock_before": "Int64", "added": "Int64",
        "sold": "Int64", "slice": "int32", "n": "Int64", "net": "Int64", "need": "Int64",
        "received": "Int64", "exit_stock": "Int64", "known": "boolean"})


def _start_run(batch: pd.DataFrame, lo: int, product: str, slice_no: int, first_run: bool,
               refold: bool) -> _Run:
    """State for a product run starting at row ``lo``.

    In a refold pass every run is a slice whose entry the driver settled; the
    entry travels on the rows. Otherwise a run that starts with the product's
    marker folds from its stored stock; the first run of a partition without a
    marker either continues a product from the previous partition or belongs
    to a product missing from the catalogue, so its rows are kept relative to
    an entry settled later; any other run without a marker is of a product
    missing from the catalogue.
    """
    if refold:
        return _Run(product, slice_no, "fold", bool(batch["_entry_known"].iat[lo]),
                    int(batch["_entry_stock"].iat[lo]), batch["_entry_pid"].iat[lo],
                    batch["_entry_pname"].iat[lo])
    if bool(batch["is_marker"].iat[lo]):
        opening = batch["opening"].iat[lo]
        return _Run(product, slice_no, "fold", True, 0 if pd.isna(opening) else int(opening),
                    batch["product_id"].iat[lo], batch["product_name"].iat[lo])
    if first_run:
        return _Run(product, slice_no, "relative")
    return _Run(product, slice_no, "fold", False)


def _fold_partitions(refold: bool):
    """The per-partition pass.

    The first pass reads range slices, one per partition. A refold pass reads
    only slices whose entry the driver settled, with the entry on their rows,
    and reports the exit of every run. Each Arrow batch is handled with array
    operations: Python loops over the product runs of the batch, and over
    single requests only in runs where a sale is refused.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Run | None = None
        for batch in batches:
            if not len(batch):
                continue
            ended: list[_Run] = []
            exits: list[_Run] = []
            slice_ids = batch["slice"].to_numpy().astype(np.int64)
            products = batch["product_uuid"].to_numpy()
            seqs = batch["seq"].to_numpy().astype(np.int64)
            is_marker = batch["is_marker"].to_numpy().astype(bool)
            added = batch["added"].to_numpy().astype(np.int64)
            sold = batch["sold"].to_numpy().astype(np.int64)
            changes = (products[1:] != products[:-1]) | (slice_ids[1:] != slice_ids[:-1])
            starts = np.flatnonzero(np.r_[True, changes])
            ends = np.r_[starts[1:], len(batch)]
            lengths = ends - starts
            runs: list[_Run] = []
            entry = np.zeros(len(starts), dtype=np.int64)
            prev_seq = np.r_[0, seqs[:-1]]
            for k, lo in enumerate(starts):
                product, slice_no = products[lo], int(slice_ids[lo])
                if current is None or current.product != product or current.slice_no != slice_no:
                    if current is not None and current.mode == "relative":
                        ended.append(current)
                    elif current is not None and refold:
                        exits.append(current)
                    current = _start_run(batch, lo, product, slice_no, current is None, refold)
                runs.append(current)
                entry[k] = current.stock
                prev_seq[lo] = current.last_seq
                current.last_seq = int(seqs[ends[k] - 1])
            modes = np.array([r.mode for r in runs], dtype=object)
            row_mode = np.repeat(modes, lengths)
            # Drop markers and repeated deliveries (equal seq, adjacent after the sort).
            keep = ~is_marker & (seqs != prev_seq)
            valid = keep & (((added >= 1) & (sold == 0)) | ((sold >= 1) & (added == 0)))
            delta = np.where(valid, added - sold, 0)
            total = np.cumsum(delta)
            within = total - np.repeat(total[starts] - delta[starts], lengths)
            low = np.minimum.reduceat(within, starts)
            row_entry = np.repeat(entry, lengths)
            after = row_entry + within
            applied = valid.copy()
            known = np.repeat(np.array([r.known for r in runs]), lengths)
            for k, r in enumerate(runs):
                lo, hi = starts[k], ends[k]
                if r.mode == "fold" and r.known and entry[k] < -low[k]:
                    sel = np.flatnonzero(keep[lo:hi]) + lo
                    ok, folded, _ = fold_run(added[sel], sold[sel], valid[sel], int(entry[k]))
                    applied[sel] = ok
                    values = np.zeros(hi - lo, dtype=np.int64)
                    values[sel - lo] = folded
                    after[lo:hi] = _carry_forward(values, keep[lo:hi], int(entry[k]))
                if r.mode == "relative":
                    r.n += int(keep[lo:hi].sum())
                    r.low = min(r.low, int(entry[k] + low[k]))
                    r.received += int(added[lo:hi][valid[lo:hi]].sum())
                if r.mode in ("fold", "relative") and hi > lo:
                    r.stock = int(after[hi - 1]) if r.known or r.mode == "relative" else 0
            before = after - np.where(applied, added - sold, 0)
            status = np.where(row_mode == "relative", np.where(valid, OK, INVALID),
                              np.where(~known, NOT_FOUND,
                                       np.where(applied, OK, np.where(valid, INSUFFICIENT, INVALID))))
            unknown_fold = (row_mode == "fold") & ~known
            rows = pd.DataFrame({
                "kind": np.where(row_mode == "relative", "relative", "row"),
                "product_uuid": products, "seq": seqs, "status": status,
                "stock_after": pd.array(after, dtype="Int64"),
                "stock_before": pd.array(before, dtype="Int64"),
                "added": added, "sold": sold, "date": batch["date"].to_numpy(),
                "remarks": batch["remarks"].to_numpy(), "slice": slice_ids.astype(np.int32), "known": known,
                "product_id": np.repeat(np.array([r.pid for r in runs], dtype=object), lengths),
                "product_name": np.repeat(np.array([r.pname for r in runs], dtype=object), lengths),
            })[keep]
            rows.loc[unknown_fold[keep], ["stock_after", "stock_before"]] = pd.NA
            yield _typed(rows.reset_index(drop=True))
            if ended:
                # Summaries of continuing runs that ended in this batch, now complete.
                yield _typed(pd.DataFrame([_pending(r) for r in ended]))
            if exits:
                yield _typed(pd.DataFrame([_marker_row("exit", r, exit_stock=r.stock) for r in exits]))
        if current is not None:
            if current.mode == "relative":
                yield _typed(pd.DataFrame([_pending(current)]))
            elif current.mode == "fold":
                yield _typed(pd.DataFrame([_marker_row("exit", current, exit_stock=current.stock)]))

    return run


def _carry_forward(values: np.ndarray, keep: np.ndarray, entry: int) -> np.ndarray:
    """Stock after each row of a run where dropped rows repeat the stock before them."""
    idx = np.where(keep, np.arange(len(values)), -1)
    last = np.maximum.accumulate(idx)
    return np.where(last >= 0, values[np.maximum(last, 0)], entry)


class ExitMap:
    """How every stock from ``low`` to ``high`` at entry ends after some requests of one product.

    Entries that reach the same stock stay together from then on, so they are followed once: a *track* is
    a run of neighbouring entries with neighbouring stocks, and no two tracks share a stock. There are
    at most as many tracks as the largest sale has units, usually few.
    """

    def __init__(self, low: int, high: int):
        self.shift = 0
        self.tracks = [(low, low, high - low + 1)]          # stock less the shift, first entry, entries
        self.joined: list[tuple[int, int, int]] = []        # first entry, entries, the entry followed from then on

    def receive(self, units: int) -> None:
        self.shift += units

    def sell(self, units: int) -> None:
        """Take ``units`` from every stock that has them."""
        last, _, entries = self.tracks[-1]
        if self.tracks[0][0] + self.shift >= units:
            self.shift -= units
            return
        if last + entries - 1 + self.shift < units:
            return
        staying, moving = [], []
        for stock, entry, entries in self.tracks:
            stock += self.shift
            short = min(max(units - stock, 0), entries)
            if short:
                staying.append((stock, entry, short))
            if short < entries:
                moving.append((stock + short - units, entry + short, entries - short))
        self.shift = 0
        self.tracks = sorted(staying + [part for track in moving for part in self.apart(track, staying)])

    def apart(self, track: tuple[int, int, int], others: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """The parts of a track at stocks that no other track has; entries of the rest join those tracks."""
        stock, entry, entries = track
        for other, first, count in others:
            if other + count <= stock:
                continue
            if other >= stock + entries:
                break
            if other > stock:
                yield stock, entry, other - stock
                stock, entry, entries = other, entry + other - stock, entries - (other - stock)
            shared = min(entries, other + count - stock)
            self.joined.append((entry, shared, first + stock - other))
            stock, entry, entries = stock + shared, entry + shared, entries - shared
            if not entries:
                return
        if entries:
            yield stock, entry, entries

    def rows(self) -> list[tuple[int, int, int, bool]]:
        """The map as (first entry, entries, exit stock or entry to look up instead, whether it is the exit)."""
        return [(*part, False) for part in self.joined] + [
            (entry, entries, stock + self.shift, True) for stock, entry, entries in self.tracks]


def exit_stock(rows: list[tuple[int, int, int, bool]], entry: int) -> int:
    """Look one entry up in the sorted rows of an ``ExitMap``."""
    while True:
        first, _, target, final = rows[bisect_right(rows, entry, key=lambda row: row[0]) - 1]
        entry += target - first
        if final:
            return entry


def _map_slice(requests: pd.DataFrame) -> pd.DataFrame:
    """The exit map of one slice, for entries from ``low`` to ``high``."""
    own = requests.drop_duplicates("seq").sort_values("seq")
    exits = ExitMap(int(own["low"].iat[0]), int(own["high"].iat[0]))
    for added, sold in zip(own["added"].tolist(), own["sold"].tolist()):
        if added >= 1 and sold == 0:
            exits.receive(added)
        elif sold >= 1 and added == 0:
            exits.sell(sold)
    found = pd.DataFrame(exits.rows(), columns=["first", "entries", "target", "final"])
    return found.assign(product_uuid=own["product_uuid"].iat[0], slice=own["slice"].iat[0])


def _chain(pending: dict, exits: dict, maps: dict) -> tuple[dict, dict]:
    """Entries of pending slices, and the slices whose exit map is needed to know the others.

    ``pending`` maps (product, slice) to (net, need, received); ``exits`` maps it to
    (stock, known, id, name); ``maps`` to the rows of its exit map. A product whose first
    slice is pending has no marker anywhere, so it is missing from the catalogue. The
    second result gives the lowest and highest stock each slice may be entered with.
    """
    by_product: dict[str, list[int]] = {}
    for product, s in [*pending, *exits]:
        by_product.setdefault(product, []).append(s)
    entries, unclear = {}, {}
    for product, slices in by_product.items():
        state = (0, False, None, None)
        low = high = 0
        for s in sorted(slices):
            key = (product, s)
            if key in exits:
                state = exits[key]
                continue
            net, need, received = pending[key]
            if state is None:
                unclear[key] = (low, high)
                low, high = 0, high + received
                continue
            entries[key] = state
            stock, known, pid, pname = state
            if not known:
                continue
            if stock >= need:
                state = (stock + net, known, pid, pname)
            elif key in maps:
                state = (exit_stock(maps[key], stock), known, pid, pname)
            elif s != max(slices):
                unclear[key] = (stock, stock)
                state, low, high = None, 0, stock + received
    return entries, unclear


def _pass(rows: DataFrame, refold: bool = False) -> DataFrame:
    """Run the fold over slices, keeping its rows."""
    return cut_lineage(rows.sortWithinPartitions("slice", "product_uuid", "seq")
                       .mapInPandas(_fold_partitions(refold), PASS_OUTPUT))


def fold_movements(products: DataFrame, movements: DataFrame, partitions: int | None = None) -> DataFrame:
    """Apply movement requests to stored stock in ``seq`` order per product.

    ``products``: ``uuid, id, name, stock``. ``movements``: ``product_uuid,
    seq, date, added, sold, remarks``; copies of a request count once.
    Returns one row per distinct request: ``product_uuid, seq, status,
    stock_after, stock_before, added, sold, date, remarks, product_id,
    product_name``, status one of ``not_found``, ``invalid_quantity``,
    ``insufficient_stock`` and ``ok``. Stored stock NULL counts as 0.
    """
    spark = movements.sparkSession
    ensure_spark_checkpoint(spark)
    markers = products.select(
        F.col("uuid").alias("product_uuid"), F.lit(MARKER_SEQ).cast("long").alias("seq"),
        F.lit(True).alias("is_marker"), F.lit(0).alias("added"), F.lit(0).alias("sold"),
        F.col("stock").cast("long").alias("opening"), F.col("id").alias("product_id"),
        F.col("name").alias("product_name"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("remarks"))
    requests = movements.select(
        "product_uuid", F.col("seq").cast("long").alias("seq"), F.lit(False).alias("is_marker"),
        F.col("added").cast("int").alias("added"), F.col("sold").cast("int").alias("sold"),
        F.lit(None).cast("long").alias("opening"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"), "date", "remarks")
    started = time.monotonic()
    sliced = freeze_slices(range_slices(markers.unionByName(requests),
                                        [F.col("product_uuid"), F.col("seq")], partitions)
                           .sortWithinPartitions("product_uuid", "seq")
                           .withColumn("slice", F.spark_partition_id()))
    log.info("stock fold: sliced in %.1fs", time.monotonic() - started)

    passed = _pass(sliced)
    pending, exits, maps = {}, {}, {}
    for row in passed.where(F.col("kind").isin("pending", "exit")).select(
            "kind", "product_uuid", "slice", "net", "need", "received", "exit_stock", "known",
            "product_id", "product_name").collect():
        key = (row["product_uuid"], int(row["slice"]))
        if row["kind"] == "pending":
            pending[key] = (int(row["net"]), int(row["need"]), int(row["received"]))
        else:
            exits[key] = (int(row["exit_stock"]), bool(row["known"]), row["product_id"], row["product_name"])
    entered, unclear = _chain(pending, exits, maps)
    if unclear:
        bounds = spark.createDataFrame([(*key, *limits) for key, limits in unclear.items()],
                                       "product_uuid string, slice int, low long, high long")
        mapped = (sliced.where(~F.col("is_marker")).select("product_uuid", "slice", "seq", "added", "sold")
                  .join(bounds, ["product_uuid", "slice"]).groupBy("product_uuid", "slice")
                  .applyInPandas(_map_slice, "product_uuid string, slice int, first long, entries long, "
                                             "target long, final boolean"))
        for row in mapped.collect():
            maps.setdefault((row["product_uuid"], row["slice"]), []).append(
                (row["first"], row["entries"], row["target"], row["final"]))
        for rows in maps.values():
            rows.sort()
        entered, unclear = _chain(pending, exits, maps)
    refusing = {key: state for key, state in entered.items() if state[1] and state[0] < pending[key][1]}
    linear = {key: state for key, state in entered.items() if key not in refusing}
    log.info("stock fold after %.1fs: %d slices finished by their entry, %d mapped, %d to fold",
             time.monotonic() - started, len(linear), len(maps), len(refusing))
    parts = [passed.where(F.col("kind") == "row")]
    relative = passed.where(F.col("kind") == "relative")
    if refusing:
        settled = spark.createDataFrame([(*key, *state) for key, state in refusing.items()], ENTRY_SCHEMA)
        parts.append(_pass(sliced.join(settled, ["product_uuid", "slice"]), refold=True).where(F.col("kind") == "row"))

    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if linear:
        entries = spark.createDataFrame([(*key, *state) for key, state in linear.items()], ENTRY_SCHEMA)
        rel = relative.drop("known", "product_id", "product_name").join(entries, ["product_uuid", "slice"])
        known = F.col("_entry_known")
        finished = rel.select(
            "product_uuid", "seq",
            F.when(known, F.col("status")).otherwise(F.lit(NOT_FOUND)).alias("status"),
            F.when(known, F.col("stock_after") + F.col("_entry_stock")).alias("stock_after"),
            F.when(known, F.col("stock_before") + F.col("_entry_stock")).alias("stock_before"),
            "added", "sold", "date", "remarks",
            F.col("_entry_pid").alias("product_id"), F.col("_entry_pname").alias("product_name"))
        return out.select(*RESULT_COLUMNS).unionByName(finished)
    return out.select(*RESULT_COLUMNS)
