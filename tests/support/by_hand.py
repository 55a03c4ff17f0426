"""Sequential pure Python reference implementations used to verify the Spark jobs."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from pricetide.plans.load_rules import WatermarkPolicy, LoadRules, BadDataPolicy

_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "system_timestamp")


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def number(text: str | None, scale: int) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    # Clamping is safe: any value over twenty digits is already out of range for a price or rate.
    value = max(Decimal("-1e20"), min(Decimal(text), Decimal("1e20")))
    return value.quantize(Decimal(10) ** -scale, context=Context(50, ROUND_HALF_UP))


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    )
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def normalize_id(text: str | None) -> str | None:
    try:
        value = uuid.UUID(text or "")
    except ValueError:
        return None
    valid_forms = [
        template % digits
        for template in ("%s", "{%s}")
        for digits in (value, value.hex)
    ]
    return str(value) if text.lower() in valid_forms else None


def typed(record: Mapping) -> dict:
    price = number(record["price"], 2)
    return {
        "id": normalize_id(record["id"]),
        "item": record["item"] or None,
        "price": price if price is not None and abs(price) < 10**8 else None,
        "currency": record["currency"] or None,
    } | {column: parse_timestamp(record[column]) for column in _TIMESTAMP_COLUMNS}


def load(
    table: dict[str, dict],
    mark: datetime,
    files: Mapping[str, Sequence[Mapping]],
    rules: LoadRules,
) -> list[tuple[str, str, datetime]]:
    """Upsert files into ``table`` in order. Return each file's name, status and resulting watermark."""
    quarantine_enabled = rules.on_bad_data == BadDataPolicy.QUARANTINE_ROWS
    outcomes = []
    for file_name, raw_records in files.items():
        rows = [
            row
            for row in map(typed, raw_records)
            if not quarantine_enabled or None not in row.values()
        ]
        accepted = [
            row for row in rows if row["updated_at"] and row["updated_at"] > mark
        ]
        has_bad_data = (
            any(
                record[column] and not parse_timestamp(record[column])
                for record in raw_records
                for column in _TIMESTAMP_COLUMNS[1:]
            )
            or any(None in row.values() for row in accepted)
            or len({row["id"] for row in accepted}) < len(accepted)
        )
        if rules.on_bad_data == BadDataPolicy.STOP and any(
            o[1] == "failed" for o in outcomes
        ):
            status = "not_run"
        elif has_bad_data and not quarantine_enabled:
            status = "failed"
        else:
            status = "applied" if accepted else "skipped"
        if status == "applied":
            for row in accepted:
                if (
                    table.setdefault(row["id"], row)["system_timestamp"]
                    < row["system_timestamp"]
                ):
                    table[row["id"]] = row
            watermark_rows = (
                accepted if rules.advance_on == WatermarkPolicy.ACCEPTED_ROWS else rows
            )
            mark = max(
                mark, *(row["system_timestamp"] or mark for row in watermark_rows)
            )
        outcomes.append((file_name, status, mark))
    return outcomes


def parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            parse_float=JsonNumber,
            parse_int=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def rate_entries(response: Mapping) -> dict[str, Decimal | str] | str:
    """Map target currencies to rates or rejection reasons, or return a response-level error code."""
    payload = parse_json_object(response["body"])
    if response["status"] != 200:
        return "no_answer" if response["status"] is None else "bad_status"
    if payload is None:
        return "bad_json"
    if not isinstance(payload.get("rates"), dict):
        return "no_rates"
    return {target: _parse_rate(value) for target, value in payload["rates"].items()}


def _parse_rate(value: object) -> Decimal | str:
    rate = number(value, 21) if isinstance(value, str) else None
    if rate is None:
        return "null_rate" if value is None else "not_number"
    return "not_positive" if rate <= 0 else "too_large" if rate >= 10**6 else rate


def extract_quotes(response: Mapping) -> dict[str, Decimal]:
    entries = rate_entries(response)
    items = entries.items() if isinstance(entries, dict) else ()
    return {target: rate for target, rate in items if isinstance(rate, Decimal)}


def apply_refresh_runs(
    currencies: dict,
    rates: dict,
    currency_responses: Sequence[Mapping],
    rate_responses: Sequence[Mapping],
) -> None:
    """Upsert each refresh run into ``currencies`` and ``rates`` in chronological order."""
    for run in sorted(
        currency_responses, key=lambda run: (run["fetched_at"], run["run_id"])
    ):
        staged_currencies = {
            code: (entry["name"], entry["symbol"] or None)
            for code, entry in (parse_json_object(run["body"]) or {}).items()
            if isinstance(entry, dict)
            and type(entry.get("name")) is str
            and type(entry.get("symbol", 0)) in (str, type(None))
        }
        if all(code and name for code, (name, _) in staged_currencies.items()):
            currencies.update(staged_currencies)
        staged_rates = [
            ((response["base_currency"], target), rate)
            for response in rate_responses
            if response["run_id"] == run["run_id"]
            and response["base_currency"] in staged_currencies
            for target, rate in extract_quotes(response).items()
        ]
        all_currencies_known = all(
            code and code in currencies for pair, _ in staged_rates for code in pair
        )
        if all_currencies_known and len(dict(staged_rates)) == len(staged_rates):
            rates.update(staged_rates)


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if len(set(pair)) > 1),
        len(shorter),
    )
    return a != b and longer[prefix_len + 1 :] in (
        shorter[prefix_len:],
        shorter[prefix_len + 1 :],
    )


def components(nodes: Sequence, edges: Sequence[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
