"""Apply requests to account state in order. This is the only sequential step of settlement.

Whether a request is accepted depends on which earlier ones were, which a window function cannot
express. Spark decodes, shuffles and sorts the requests. Each function here iterates over one
partition, sorted by holder, slice and seq, with a single account in memory. A row with an ``account``
and no seq comes first and provides the initial state. Amounts are integers scaled by 10,000.
"""

import json
from collections import deque
from collections.abc import Container, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhall.functions.arrow_steps import Batches
from tallyhall.functions.arrow_values import (
    mask_column,
    deduplicate_list_items,
    to_batch,
    to_column,
    to_values,
)
from tallyhall.sources.logs import VERDICT, serialize_accounts, serialize_positions

# Field order of the request, position and ledger entry tuples.
REQUEST = (
    "seq",
    "ts",
    "symbol",
    "company_name",
    "instrument_type",
    "is_buy",
    "shares",
    "price",
    "transaction_value",
)
POSITION = (
    "symbol",
    "company_name",
    "instrument_type",
    "opened_seq",
    "position_shares",
    "last_price",
    "cost_basis",
)
ENTRY = (
    "reason",
    "booked_at",
    "cash",
    "account_value",
    "account_gain",
    "realized_gain",
    "position",
    "positions",
)

NO_POSITION = (None, None, None, 0, 0, 0, 0)
_ACCEPTING = ("open", "increase", "reduce", "close")
_QUARANTINING = ("malformed", "unknown_holder", "out_of_order")
MALFORMED, UNKNOWN_HOLDER, OUT_OF_ORDER = (
    (reason, 0, 0, 0, 0, 0, NO_POSITION, ()) for reason in _QUARANTINING
)

# Entry columns that are null unless the request is decided, is accepted, or leaves shares held, respectively.
_IF_DECIDED = (
    "booked_at",
    "cash",
    "account_value",
    "account_gain",
    "realized_gain",
    "position_shares",
    "verdict",
)
_IF_ACCEPTED = ("opened_seq", "positions", "snapshot")
_IF_HELD = ("cost_basis", "last_price")

# The message that consumers of the rejected log receive for a rejected buy.
NO_FUNDS_MESSAGE = "Insufficient funds"

# The slice ID for a holder whose requests are not split into slices.
UNCUT = -1

# Verdict codes set by the sequential pass; all other requests get 1.
_OUT_OF_ORDER, _UNFUNDED = 0, 2

# Maximum rows per batch; each row may produce an entry with a full list of positions.
BATCH_ROWS = 2_500

# Approximate total number of positions per output batch of entries.
BATCH_POSITIONS = 50_000

_AMOUNT = pa.decimal128(38, 4)
_PRICE = pa.decimal128(18, 4)
_POSITION = pa.struct(
    zip(POSITION, [*[pa.string()] * 3, pa.int64(), pa.int64(), _PRICE, _PRICE])
)


def divide_half_even(dividend: int, divisor: int) -> int:
    """Divide by a positive divisor and round to the nearest integer, with ties to even."""
    quotient, remainder = divmod(dividend, divisor)
    return quotient + (2 * remainder + quotient % 2 > divisor)


def parse_state(text: str) -> tuple:
    """Parse an account's state from JSON. Every amount must have exactly four decimal places."""
    return json.loads(
        text,
        object_hook=lambda fields: tuple(fields.values()),
        parse_float=lambda amount: int(amount.replace(".", "")),
    )


class Account:
    """A holder's cash and positions."""

    def __init__(self, holder: str, state: tuple):
        self.holder, self.state = holder, state

    def settle(
        self,
        requests: Iterable[tuple],
        snapshots: bool = False,
        unfunded: Container[int] | None = None,
    ) -> Iterator[tuple]:
        """Validate and apply ``requests`` in order, yielding a ledger entry for each; then update ``state``.

        If ``unfunded`` provides the seqs of buys with insufficient funds, it replaces the cash check.
        """
        (
            *prefix,
            accepted_seq,
            last_seq,
            booked_at,
            num_accepted,
            num_rejected,
            cash,
            value,
            gain,
            holdings,
        ) = self.state
        positions = {position[0]: position for position in holdings}

        for (
            seq,
            ts,
            symbol,
            company_name,
            instrument_type,
            is_buy,
            shares,
            price,
            amount,
        ) in requests:
            if last_seq is not None and seq <= last_seq:
                yield OUT_OF_ORDER
                continue
            if last_seq is None or ts > booked_at:
                booked_at = ts
            last_seq = seq

            position = positions.get(symbol, NO_POSITION)
            _, name, asset_type, opened_seq, old_shares, old_price, old_basis = position
            if not (
                (cash > amount if unfunded is None else seq not in unfunded)
                if is_buy
                else old_shares >= shares
            ):
                num_rejected += 1
                reason = "insufficient_funds" if is_buy else "insufficient_shares"
                yield reason, booked_at, cash, value, gain, 0, position, ()
                continue

            new_shares, cash_flow = (
                (old_shares + shares, -amount)
                if is_buy
                else (old_shares - shares, amount)
            )
            realized = 0
            if not is_buy:
                reason = "reduce" if new_shares else "close"
                basis = old_basis
                realized = (price - old_basis) * shares
            elif old_shares:
                reason = "increase"
                basis = divide_half_even(old_basis * old_shares + amount, new_shares)
            else:
                reason = "open"
                basis = price
                name = company_name
                asset_type = instrument_type
                opened_seq = seq
            position = positions[symbol] = (
                symbol,
                name,
                asset_type,
                opened_seq,
                new_shares,
                price,
                basis,
            )
            if not new_shares:
                del positions[symbol]

            accepted_seq = seq
            num_accepted += 1
            cash += cash_flow
            value += cash_flow + price * new_shares - old_price * old_shares
            gain += (
                realized
                + (price - basis) * new_shares
                - (old_price - old_basis) * old_shares
            )
            snapshot = sorted(positions.values()) if snapshots else ()
            yield reason, booked_at, cash, value, gain, realized, position, snapshot

        holdings = sorted(positions.values())
        self.state = (
            *prefix,
            accepted_seq,
            last_seq,
            booked_at,
            num_accepted,
            num_rejected,
            cash,
            value,
            gain,
            holdings,
        )


def settle_slices(batches: Batches, schema: pa.Schema) -> Batches:
    """Emit a ledger entry per request, plus the final states of unsliced accounts if ``schema`` has ``account``."""
    emit_snapshots = "positions" in schema.names or "snapshot" in schema.names
    emit_state = "account" in schema.names
    current_key = initial_state = account = None
    pending_accounts: list[Account] = []
    for batch in _split_batches(batches):
        initial_states = iter(to_values(batch["account"].drop_null()))
        request_batch = batch.filter(batch["account"].is_null()).drop_columns("account")
        requests, entries = _iter_requests(request_batch), []
        for (holder, slice_id, is_state), count in _runs(
            batch["holder"], batch["slice"], batch["account"].is_valid()
        ):
            if (holder, slice_id) != current_key:
                current_key = (holder, slice_id)
                initial_state = None
                account = None
            if is_state:
                initial_state = next(initial_states)
            elif initial_state is None:
                entries += [
                    MALFORMED if holder is None else UNKNOWN_HOLDER
                    for _ in islice(requests, count)
                ]
            else:
                if account is None:
                    account = Account(holder, parse_state(initial_state))
                    if emit_state and slice_id == UNCUT:
                        pending_accounts.append(account)
                entries += account.settle(islice(requests, count), emit_snapshots)
        for start, stop in _chunk_ranges(entries) if entries else ():
            yield _entries_to_batch(
                request_batch[start:stop], entries[start:stop], schema
            )
        # The last account's requests may continue in the next batch.
        if completed_accounts := pending_accounts[:-1]:
            yield _accounts_to_batch(completed_accounts, schema)
            del pending_accounts[:-1]
    if pending_accounts:
        yield _accounts_to_batch(pending_accounts, schema)


def pack_slices(batches: Batches, schema: pa.Schema) -> Batches:
    """Serialize each run of sorted requests into one row, which Spark can shuffle without per-request overhead.

    ``packed`` holds the full requests; ``terms`` holds only the integers needed to determine their verdicts.
    """
    for batch in batches:
        start = 0
        for (holder, slice_id), count in _runs(batch["holder"], batch["slice"]):
            requests = batch.select([*REQUEST, "lane"]).slice(start, count)
            terms = {
                "seq": requests["seq"],
                "symbol": requests["symbol"].dictionary_encode(),
                "change": pc.if_else(
                    requests["is_buy"],
                    requests["shares"],
                    pc.negate(requests["shares"]),
                ),
                "amount": to_values(requests["transaction_value"]),
            }
            payloads = {
                "terms": [_serialize_batch(pa.record_batch(terms))],
                "packed": [_serialize_batch(requests)],
            }
            yield to_batch(
                schema,
                {
                    "holder": [holder],
                    "slice": [slice_id],
                    "seq": requests["seq"][:1],
                    **payloads,
                },
            )
            start += count


def relay_cash(batches: Batches, schema: pa.Schema) -> Batches:
    """Run the sequential pass: emit one ``verdicts`` byte per packed request, tracking only cash and share counts."""
    for _, holder_rows in groupby(_rows(batches), lambda row: row["holder"]):
        if (initial_state := next(holder_rows)["account"]) is None:
            continue
        *_, last_seq, _, _, _, cash, _, _, positions = parse_state(initial_state)
        shares_by_symbol = {
            symbol: shares for symbol, _, _, _, shares, _, _ in positions
        }
        for packed_row in holder_rows:
            seqs, symbols, deltas, amounts = _deserialize_batch(
                packed_row["terms"]
            ).columns
            seqs, symbol_names = seqs.to_numpy(), to_values(symbols.dictionary)
            in_order = np.append(True, seqs[1:] > seqs[:-1]) & (
                last_seq is None or seqs > last_seq
            )
            last_seq = seqs[-1] if in_order.any() else last_seq
            share_counts = [shares_by_symbol.get(name, 0) for name in symbol_names]
            verdicts = bytearray(in_order)
            columns = (np.arange(len(seqs)), symbols.indices, deltas, amounts)
            for i, symbol_id, delta, amount in zip(
                *(np.asarray(column)[in_order].tolist() for column in columns)
            ):
                if delta < 0:
                    if share_counts[symbol_id] + delta >= 0:
                        cash += amount
                        share_counts[symbol_id] += delta
                elif cash > amount:
                    cash -= amount
                    share_counts[symbol_id] += delta
                else:
                    verdicts[i] = _UNFUNDED
            shares_by_symbol.update(zip(symbol_names, share_counts))
            yield to_batch(
                schema, {"row": [packed_row["row"]], "verdicts": [bytes(verdicts)]}
            )


def split_packs(batches: Batches, schema: pa.Schema, lanes: int) -> Batches:
    """Split each packed row into one row per lane, including empty lanes, flagging ``unfunded`` buys by verdict."""
    for packed_row in _rows(batches):
        verdicts = np.frombuffer(packed_row["verdicts"], np.uint8)
        requests = _deserialize_batch(packed_row["packed"]).append_column(
            "unfunded", pa.array(verdicts == _UNFUNDED)
        )
        lane_ids = np.where(verdicts == _OUT_OF_ORDER, -1, requests["lane"].to_numpy())
        payloads = [
            _serialize_batch(requests.filter(lane_ids == lane)) for lane in range(lanes)
        ]
        key_columns = {
            name: [packed_row[name]] * lanes
            for name in ("holder", "slice", "seq", "row")
        }
        yield to_batch(schema, key_columns | {"lane": range(lanes), "packed": payloads})


def relay_lanes(batches: Batches, schema: pa.Schema) -> Batches:
    """Emit each lane's partial account state before every slice, then its final state with a null slice."""
    for (holder, _), lane_rows in groupby(
        _rows(batches), lambda row: (row["holder"], row["lane"])
    ):
        account = Account(holder, parse_state(next(lane_rows)["account"]))
        for slice_id, packed_rows in groupby(lane_rows, lambda row: row["slice"]):
            yield to_batch(
                schema,
                {"holder": [holder], "slice": [slice_id], "account": [account.state]},
            )
            for requests in (
                _deserialize_batch(packed_row["packed"]) for packed_row in packed_rows
            ):
                unfunded = set(to_values(requests["seq"].filter(requests["unfunded"])))
                deque(
                    account.settle(
                        _iter_requests(requests) if len(requests) else (),
                        unfunded=unfunded,
                    ),
                    maxlen=0,
                )
        yield _accounts_to_batch([account], schema)


def cover_sales(batches: Batches) -> Batches:
    """Add ``accepted`` to requests sorted by holder, symbol and seq, assuming every buy has sufficient funds.

    ``change`` is the signed share quantity: positive for buys and negative for sales.
    """
    current_key, shares_held = None, 0
    for batch in batches:
        accepted = []
        holders, symbols, deltas = (
            to_values(batch[name]) for name in ("holder", "symbol", "change")
        )
        for position_key, delta in zip(zip(holders, symbols), deltas):
            if position_key != current_key:
                current_key, shares_held = position_key, 0
            accepted.append(shares_held + delta >= 0)
            shares_held += delta * accepted[-1]
        yield batch.append_column("accepted", pa.array(accepted, pa.bool_()))


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, BATCH_ROWS)
    )


def _runs(*columns: pa.Array) -> Iterator[tuple[tuple, int]]:
    run_ends = np.unique(
        np.concatenate([pc.run_end_encode(column).run_ends for column in columns])
    )
    keys = zip(*(to_values(column.take(run_ends - 1)) for column in columns))
    return zip(keys, np.diff(run_ends, prepend=0).tolist())


def _iter_requests(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(to_values(batch[name]) for name in REQUEST))


def _chunk_ranges(entries: list[tuple]) -> Iterator[tuple[int, int]]:
    chunk_ids = np.cumsum([len(entry[-1]) for entry in entries]) // BATCH_POSITIONS
    return pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(entries)]
    )


def _entries_to_batch(
    requests: pa.RecordBatch, entries: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    fields = dict(zip(ENTRY, zip(*entries)))
    fields.update(zip(POSITION, zip(*fields["position"])))
    fields.update(
        zip(requests.schema.names, requests.columns),
        reason=pa.array(fields["reason"], pa.string()),
    )
    is_accepted = pc.is_in(fields["reason"], pa.array(_ACCEPTING))
    is_decided = pc.invert(pc.is_in(fields["reason"], pa.array(_QUARANTINING)))
    fields["outcome"] = pc.if_else(
        is_accepted, "accepted", pc.if_else(is_decided, "rejected", "quarantined")
    )
    fields["message"] = pc.if_else(
        pc.equal(fields["reason"], "insufficient_funds"), NO_FUNDS_MESSAGE, None
    )
    fields["position_shares"] = pa.array(fields["position_shares"], pa.int64())
    has_shares = pc.greater(fields["position_shares"], 0)
    if "verdict" in schema.names:
        fields["verdict"] = VERDICT.texts(fields)
    if "snapshot" in schema.names:
        fields |= {
            name: to_column(fields[name], _AMOUNT)
            for name in ("cash", "account_value", "account_gain")
        }
        fields["snapshot"] = serialize_accounts(
            fields, _positions_to_json(fields["positions"])
        )
    columns = dict(zip(schema.names, to_batch(schema, fields).columns))
    for mask, names in (
        (is_decided, _IF_DECIDED),
        (is_accepted, _IF_ACCEPTED),
        (has_shares, _IF_HELD),
    ):
        columns |= {
            name: mask_column(columns[name], mask) for name in names if name in columns
        }
    return to_batch(schema, columns)


def _positions_to_json(snapshots: tuple[list, ...]) -> pa.ListArray:
    """Serialize each snapshot's positions to JSON. A trade changes one position, so only that one is reserialized."""
    unique_positions, indices, offsets = deduplicate_list_items(snapshots, _POSITION)
    fields = dict(zip(POSITION, unique_positions.flatten()))
    shares = fields["position_shares"]
    price = fields["last_price"]
    basis = fields["cost_basis"]
    decimal_shares = shares.cast(pa.decimal256(19, 0))
    json_fields = {
        name: fields[name] for name in ("symbol", "company_name", "instrument_type")
    } | {
        "shares": shares,
        "price": price,
        "cost_basis": basis,
        "gain": pc.multiply(pc.subtract(price, basis), decimal_shares),
        "position_value": pc.multiply(price, decimal_shares),
    }
    return pa.ListArray.from_arrays(
        offsets, serialize_positions(json_fields).take(indices)
    )


def _accounts_to_batch(accounts: list[Account], schema: pa.Schema) -> pa.RecordBatch:
    return to_batch(
        schema,
        {
            "holder": [a.holder for a in accounts],
            "account": [a.state for a in accounts],
        },
    )
