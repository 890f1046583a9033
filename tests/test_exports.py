"""Tests for reading and parsing JSON exports. The malformed files are synthetic."""

from __future__ import annotations

import json

import pytest
from basketlens.sources.exports import parse_exports, read_events
from basketlens.sources.tables import read_table
from tests.brute_force import parse_body
from tests.helpers import assert_rows, frame
from tests.shop import as_body, as_exports, make_line

VALID_EVENT = '{"properties": {"quantity": 1}}'

MALFORMED_BODIES = {
    None: "no body",
    "": "not a JSON array",
    "null": "not a JSON array",
    VALID_EVENT: "not a JSON array",
    f"[{VALID_EVENT}": "invalid JSON",
    f"[{VALID_EVENT},": "invalid JSON",
    f"[{VALID_EVENT},]": "invalid JSON",
    f"[{VALID_EVENT}] and more": "invalid JSON",
    f"[{VALID_EVENT}]]": "invalid JSON",
    f"[{VALID_EVENT}][{VALID_EVENT}]": "invalid JSON",
    f"[{VALID_EVENT}],[5]": "invalid JSON",
    f"[{VALID_EVENT}, NaN]": "invalid JSON",
    f"[{VALID_EVENT}, 007]": "invalid JSON",
    f"[{VALID_EVENT}, 0{'7' * 50}]": "invalid JSON",
    f"[{{{'7' * 50}: 1}}]": "invalid JSON",
    f"[{VALID_EVENT}, 'single']": "invalid JSON",
    f'[{VALID_EVENT}, "raw\ttab"]': "invalid JSON",
    f"[{VALID_EVENT} /* remark */]": "invalid JSON",
}

# JSON literals, each tested as the value of every field.
VALUES = [
    "7",
    "-0",
    "7.0",
    "7e0",
    "0.1",
    "1e-400",
    "1e400",
    "0.30000000000000004441",
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "123456789012345678901234567890",
    "9" * 38,
    "1234567890" * 3 + "123456789",
    "-" + "1234567890" * 120,
    "0." + "3" * 1200,
    "1" * 45 + "e-40",
    f'"a \\\\\\" {"7" * 45}, b"',
    f"[{'8' * 50}]",
    '"7"',
    '" padded "',
    '""',
    '"NaN"',
    r'"café 🎁 \"quoted\"\n"',
    '"2024-03-31T02:30:00"',
    '"2024-02-30T10:00:00"',
    "true",
    "null",
    "[7]",
    '{"quantity": 7}',
]


def parse(spark, bodies):
    return parse_exports(frame(spark, "event_exports", as_exports(bodies, first=0)))


def expected_lines(bodies):
    files = enumerate(map(parse_body, bodies))
    return [
        (export_id, position, *fields.values())
        for export_id, lines in files
        for position, fields in lines.items()
    ]


def test_malformed_files_are_quarantined_in_full(spark):
    parsed = parse(spark, list(MALFORMED_BODIES))
    assert parsed.lines.isEmpty()
    assert_rows(parsed.quarantine.select("content", "reason"), MALFORMED_BODIES.items())


def test_rejected_events_keep_their_positions(spark):
    elements = [
        "null",
        "3",
        json.dumps(VALID_EVENT),
        f"[{VALID_EVENT}]",
        "{}",
        '{"properties": [1]}',
        '{"Properties": {}}',
    ]
    parsed = parse(
        spark, [f'[{",".join(elements)}, {{"properties": {{}}}}]', "\n[ ]\n"]
    )
    assert_rows(parsed.lines, [(0, 7, *[None] * 8)])
    reasons = ["event is not an object"] * 4 + ["properties is not an object"] * 3
    assert_rows(parsed.quarantine.select("position", "reason"), enumerate(reasons))
    assert_rows(parsed.export_ids, [(0,), (1,)])


def test_fields_accept_only_values_of_matching_type(spark):
    members = (
        ", ".join(f'"{name}": {value}' for name in make_line(1, "A"))
        for value in VALUES
    )
    bodies = [f'[{{"properties": {{{fields}}}}}]' for fields in members]
    assert_rows(parse(spark, bodies).lines, expected_lines(bodies), tolerance=0)


def test_keys_are_case_sensitive_and_duplicate_keys_use_last_value(spark):
    bodies = [
        '[{"properties": {"quantity": 1, "quantity": 2, "Quantity": 3, "country": "NL", "country": []}}]',
        '[{"properties": {"quantity": 1}, "properties": {"customer_id": 4}}]',
        '[{"properties": {"quantity": 1}, "properties": null}]',
        r'[{"properties": {"quantity": 5, "device": {"country": "ZZ"}}}]',
    ]
    assert_rows(parse(spark, bodies).lines, expected_lines(bodies))


def test_json_array_and_jsonl_files_yield_same_ordered_lines(spark, tmp_path):
    for day in range(3):
        events = json.loads(as_body([make_line(day, f"P{i}") for i in range(4)]))
        (tmp_path / f"day-{day}.json").write_text(json.dumps(events, indent=2))
        (tmp_path / f"day-{day}.jsonl").write_text("\n".join(map(json.dumps, events)))
    expected = [(day, f"P{i}") for day in range(3) for i in range(4)]
    for pattern, json_lines in (("*.json", False), ("*.jsonl", True)):
        lines = parse_exports(
            read_events(spark, f"{tmp_path}/{pattern}", json_lines)
        ).lines
        assert [
            (row.customer_id, row.product_id) for row in sorted(lines.collect())
        ] == expected
