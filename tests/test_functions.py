import math
import random
import re
from datetime import datetime

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfmeter.functions.hashing import xxh64_hex
from shelfmeter.functions.patterns import (
    is_valid_rule,
    to_jvm_pattern,
    to_jvm_rule,
    matches_start,
)
from shelfmeter.functions.times import hour_start, parse_time
from shelfmeter.functions.urls import form_decode, is_asset, is_thumbnail
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.settings import DEFAULT_SETTINGS
from tests.made_up import make_visit
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [[value] for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_function_results(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_ids_are_xxh64_with_seed_zero(spark):
    texts = [
        "",
        "áé-oai",
        "48-oai:x:1-2024-1-1",
        *("𝒳y" * length + "z" * (length % 7) for length in range(300)),
    ]
    digests = evaluate(spark, xxh64_hex, texts)
    assert digests[:3] == ["ef46db3751d8e999", "32fe50e5e5745dc4", "f8474e53013447e4"]
    assert digests == [xxhash.xxh64_hexdigest(text.encode()) for text in texts]
    assert any(digest.startswith("0") for digest in digests)


def test_is_asset_matches_against_last_nine_characters(spark):
    cases = {
        "a/x.pdf.JPG": True,
        "a/foo.jpeg.png": True,
        "a/photo.jpg": False,
        ".pdf.jpg": False,
        None: False,
    }
    assert_function_results(
        spark, lambda url: is_asset(url, DEFAULT_SETTINGS.asset_pattern), cases
    )
    assert_function_results(
        spark,
        lambda url: is_asset(url, "png|x"),
        {"a.png": False, "png.a": True, "png-and-more": False},
    )


def test_is_thumbnail_is_case_sensitive_by_default(spark):
    assert_function_results(
        spark,
        is_thumbnail,
        {"a.pdf.jpg": True, "a.pdf.JPG": False, "a.pdf": False, None: None},
    )
    assert_function_results(
        spark, lambda url: is_thumbnail(url, ignore_case=True), {"a.PDF.JPG": True}
    )


def test_form_decoding_is_strict(spark):
    cases = {"a+b%2B%C3%B1": "a b+ñ", "%ef%bf%bd": "�", "ñ%F0%9D%92%B3": "ñ𝒳"}
    undecodable = [
        "",
        None,
        "100%",
        "%zz",
        "%+1",
        "%-0",
        "%C3",
        "%C3x%B1",
        "%ED%A0%80",
        "%EF%BF%BD%FF",
    ]
    assert_function_results(spark, form_decode, cases | dict.fromkeys(undecodable))


def test_parse_time_returns_null_for_out_of_range_or_malformed_timestamps(spark):
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-03-31 24:00:00",
        "2024-03-31 23:59:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-3-31 02:30:00",
        "2024-03-31T02:30:00",
        "2024-03-31 02:30:00\n",
        "2024-03-31",
        None,
    ]
    cases = {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)}
    assert_function_results(
        spark, parse_time, cases | dict.fromkeys(out_of_range + malformed)
    )


def test_hour_start_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    hour_starts = evaluate(
        spark, lambda _: hour_start("value"), timestamps, "timestamp_ntz"
    )
    assert hour_starts == [datetime(2024, 3, 31, 2), datetime(1969, 12, 31, 23)]


def test_robot_rule_boundary_values(tables):
    cases = {
        (0, 5): (math.inf, True),
        (0, -5): (-math.inf, True),
        (0, 0): (None, True),
        (10, 1): (0.1, True),
        (11, 22): (2.0, False),
        (11, 27.5): (2.5, True),
        (99, 297): (3.0, True),
        (100, 3000): (30.0, False),
        (None, 5): (None, False),
    }
    visits = [
        make_visit(idvisit, actions=actions, seconds=seconds)
        for idvisit, (actions, seconds) in enumerate(cases)
    ]
    classified_visits = with_human_flag(
        tables(log_visits=visits).read("log_visits")
    ).collect()
    assert {
        (row.visit_total_actions, row.total_time): (row.avg_action_time, row.is_human)
        for row in classified_visits
    } == cases


@pytest.mark.parametrize(
    "rule, valid",
    [
        (("", ""), True),
        (("(?P<n>a)", r"\g<n>$1"), True),
        ((None, ""), False),
        (("a", None), False),
        (("(a", ""), False),
        (("(a)", r"\2"), False),
        (("(a)", r"\g<n>"), False),
        (("a", r"\q"), False),
        (("(?<n>a)", ""), False),
    ],
)
def test_rule_validation_uses_python_regex_syntax(rule, valid):
    assert is_valid_rule(*rule) == valid


def test_only_supported_regex_rules_translate_to_jvm():
    assert to_jvm_rule(
        r"^oai:https?://(?P<the_host>[^/]+)/api:(.+)$", r"oai:\g<the_host>:\2"
    )
    assert to_jvm_rule(r"\s+|\.v\d+", "") and to_jvm_pattern(
        DEFAULT_SETTINGS.asset_pattern
    )
    assert not any(
        to_jvm_rule(pattern, "")
        for pattern in ["(?i)a", r"\ba", "(a|b)+", "a*", r"(a)\1", "a{,2}b"]
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_translated_jvm_rules_match_python_re_sub(spark):
    rng = random.Random(3)
    atoms = r"a b . ñ 𝒳 - \. \d \D \s \S \w \W \n [a-c] [^a] [\d.] [^\W_] [\s-] [+--]".split()
    atoms += r"( ) ( ) (?: (?P<a_b> | ^ $ \A \Z".split()
    tokens = atoms + "* + ? *? +? {2} {1,2} # &".split() + [" "]
    templates = ["", "$", "$1", r"\1", r"\g<1>0", r"\g<0>x", r"\g<a_b>", "\\\\", "𝒳"]
    alphabet = "aab.ñ𝒳-_1٣² \n\r\x1c\x85 ́"
    cases = []
    while len(cases) < 20_000:
        rule = "".join(rng.choices(tokens, k=rng.randint(1, 6))), rng.choice(templates)
        if is_valid_rule(*rule) and (jvm_rule := to_jvm_rule(*rule)):
            texts = [
                "".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(8)
            ]
            cases += [(*rule, *jvm_rule, text, re.sub(*rule, text)) for text in texts]
    schema = "pattern string, template string, jvm string, jvm_template string, text string, expected string"
    replace_expr = F.regexp_replace("text", F.col("jvm"), F.col("jvm_template"))
    replaced = make_df(spark, schema, cases).withColumn("found", replace_expr)
    assert replaced.filter("found != expected").take(5) == []


def test_unsupported_patterns_fall_back_to_python(spark):
    assert_function_results(
        spark,
        lambda text: matches_start(text, r"(?i)(a)\1"),
        {"Aab": True, "baa": False, None: False},
    )
