"""Fuzz tests comparing the dump and request parsers with pure-Python reference implementations.

Input lines are synthetic and deliberately corrupted at random.
"""

import json
import random
import re
from datetime import datetime
from urllib.parse import unquote_plus

from shelfmeter.operators.dumps import parse_dump_records
from shelfmeter.operators.requests import (
    DECODED_REQUESTS,
    decode_requests,
    request_lines,
)
from tests.made_up import lines, make_request_url
from tests.support import read_table, collect_sorted_rows


def corrupt_text(rng: random.Random, text: str, fuzz_tokens: list[str]) -> str:
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(fuzz_tokens)
            + text[position + rng.choice([0, 1]) :]
        )
    return text


def extract_insert_statements(sql_lines: list[str]):
    body = None
    for line in sql_lines:
        if insert_match := re.match(r"INSERT INTO `[^`]+` VALUES", line):
            body = line[insert_match.end() :]
        elif body is not None:
            body += "\n" + line
        if body is not None and line.endswith(");"):
            yield body
            body = None


def parse_value_tuples(body: str) -> list[list[str | None]]:
    """Parse a VALUES clause into tuples, or return an empty list if its token sequence is invalid."""
    token_types, tuples, characters = "", [[]], iter(body)
    for character in characters:
        if character == "'":
            value = ""
            while (character := next(characters, None)) not in ("'", None):
                value += next(characters, "") if character == "\\" else character
            token_types += "q"
            tuples[-1].append((True, value))
        elif character in "(),;\\":
            token_types += character
            tuples += [[]] * (character == "(")
        elif not character.isspace():
            prefix = tuples[-1].pop()[1] if token_types.endswith("b") else ""
            tuples[-1].append((False, prefix + character))
            token_types += "b"
    if not re.fullmatch(r"(,\((q|b+)(,(q|b+))*\))+;", "," + token_types):
        return []
    return [
        [None if value == (False, "NULL") else value[1] for value in values]
        for values in tuples
    ]


def test_parse_dump_records_matches_reference(data_dir, tables):
    rng = random.Random(5)
    literals = [
        "1",
        "NULL",
        "'NULL'",
        "''",
        "'a,b'",
        "'(c);'",
        r"'d\'e'",
        r"'f\\'",
        "' ñ '",
    ]
    fuzzed_lines = []
    for _ in range(600):
        tuples = (
            ",".join(rng.choices(literals, k=rng.choice([2, 3, 3, 3])))
            for _ in range(rng.randint(1, 4))
        )
        statement = "INSERT INTO `t` VALUES " + rng.choice([",", ",\n", "\n,"]).join(
            f"({values})" for values in tuples
        )
        fuzzed_lines += corrupt_text(
            rng,
            statement + ";",
            ["\n", "\n", "\n", "\n(", " ", "'", ",", ")", "\\", ""],
        ).split("\n")
    rows = lines("fuzzed.sql", fuzzed_lines, step=900) + read_table(
        data_dir / "sf0.01", "dump_lines"
    )

    lines_by_file = {}
    for row in sorted(rows, key=lambda row: row["line_no"]):
        lines_by_file.setdefault(row["file_name"], []).append(row["line"])
    parsed_tuples = [
        values
        for sql_lines in lines_by_file.values()
        for body in extract_insert_statements(sql_lines)
        for values in parse_value_tuples(body)
    ]
    expected = [
        (f"oai:dnet:{values[1]}", values[2] or "")
        for values in parsed_tuples
        if len(values) == 3 and values[1] is not None
    ]
    assert collect_sorted_rows(
        parse_dump_records(tables(dump_lines=rows).read("dump_lines")),
        "identifier",
        "record",
    ) == sorted(expected)


def call_or_none(func, *args, **kwargs):
    try:
        return func(*args, **kwargs)
    except (TypeError, ValueError):
        return None


def decode_request_line(line: str) -> tuple:
    raw_params = dict(
        field.partition("=")[::2] for field in line.strip().partition("?")[2].split("&")
    )
    valid_params = {
        name: value
        for name, value in raw_params.items()
        if not re.search("%(?![0-9a-fA-F]{2})", value)
    }
    get_param = {
        name: call_or_none(unquote_plus, value, errors="strict") or None
        for name, value in valid_params.items()
    }.get

    idsite = (
        int(get_param("idsite"))
        if re.fullmatch("[0-9]{1,18}", get_param("idsite") or "")
        else None
    )
    request_time = call_or_none(
        datetime.strptime, get_param("cdt"), "%Y-%m-%d %H:%M:%S"
    )
    request_time = request_time if str(request_time) == get_param("cdt") else None
    cvar_slots = call_or_none(json.loads, get_param("cvar"), object_pairs_hook=tuple)
    pairs = [pair for _, pair in cvar_slots] if isinstance(cvar_slots, tuple) else []
    is_well_formed = all(
        isinstance(pair, list) and [type(part) for part in pair] == [str, str]
        for pair in pairs
    )
    custom_vars = dict(reversed(pairs)) if is_well_formed else {}
    return (
        idsite,
        request_time,
        *map(get_param, ["_id", "url", "action_name", "urlref", "ua", "cip"]),
        3 if get_param("download") else 2 if get_param("link") else 1,
        *map(custom_vars.get, ["oaipmhID", "repositoryID", "countryID"]),
        None not in (idsite, request_time, get_param("url")),
    )


def test_decode_requests_matches_reference(data_dir, tables):
    rng = random.Random(6)
    fuzz_tokens = [
        "",
        "%",
        "&",
        "=",
        "?",
        "+",
        "1",
        "%22",
        "%5C",
        "%2C",
        "%0A",
        "ñ",
        "&url=",
        "&link=x&",
        "&idsite=2&",
    ]
    fuzzed_lines = [
        corrupt_text(rng, make_request_url("año", action_name="𝒳 y"), fuzz_tokens)
        for _ in range(2000)
    ]
    lead_bytes = "41 80 c0 c2 df e0 ed ef f0 f4 f5".split()
    trailing_bytes = "7f 80 8f 90 9f a0 bf c0".split()
    for _ in range(2000):
        hex_bytes = [
            rng.choice(lead_bytes),
            *rng.choices(trailing_bytes, k=rng.randint(0, 3)),
        ]
        fuzzed_lines.append("?ua=%" + "%".join(hex_bytes))
    rows = lines("fuzzed.log", fuzzed_lines) + read_table(
        data_dir / "sf0.01", "request_lines"
    )

    decoded_df = decode_requests(
        request_lines(tables(request_lines=rows).read("request_lines"))
    )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            decoded_df, "file_name", "line_no", *DECODED_REQUESTS.names
        )
    } == {
        (row["file_name"], row["line_no"]): decode_request_line(row["line"])
        for row in rows
        if row["line"].strip()
    }
