"""Edge-case tests for column expressions."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from footfall.functions import json_values, times, web
from footfall.functions.agents import DEFAULT_RULES, MAX_RULES, AgentRules
from footfall.functions.text import sql_literal, extract_terms
from footfall.session import overridden


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression for each value of column `x`, preserving input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
    return [result for _, result in sorted(df.select("n", expression).collect())]


def assert_expression_results(spark, expression, cases: dict, data_type="string"):
    assert evaluate_expression(spark, expression, list(cases), data_type) == list(
        cases.values()
    )


def test_ipv4_to_long(spark):
    cases = {"0.0.0.0": 0, "255.255.255.255": 2**32 - 1, "001.02.3.099": 0x01020363}
    invalid = [
        "1.2.3.256",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.0004",
        "1.2.3.4\n",
        "::1",
        "",
        None,
    ]
    assert_expression_results(
        spark, web.ipv4_to_long("x"), cases | dict.fromkeys(invalid)
    )


def test_visitor_id_preserves_boundary_between_ip_and_user_agent(spark):
    key = web.visitor_id(F.col("x")[0], F.col("x")[1])
    first_id, duplicate_id, shifted_id = evaluate_expression(
        spark, key, [["ab", "c"]] * 2 + [["a", "bc"]], "array<string>"
    )
    assert first_id == duplicate_id != shifted_id


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/St_Johns"])
def test_time_functions_ignore_session_timezone(spark, zone):
    new_year = 1_577_836_800
    hour_of_week = times.hour_of_week(F.col("x"), times.PACIFIC_TIMEZONE)
    label = F.concat_ws(
        " ", times.weekday_label(hour_of_week), times.hour_label(hour_of_week)
    )
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark,
            times.utc_year(F.col("x")),
            {new_year - 1: 2019, new_year: 2020},
            "long",
        )
        labels = {new_year: "Tuesday 4 PM", 1_593_604_800: "Wednesday 5 AM"}
        assert_expression_results(spark, label, labels, "long")
        log_epoch = F.unix_seconds(times.parse_log_time("x"))
        assert_expression_results(
            spark, log_epoch, {"31/Dec/2019:16:00:00 -0800": new_year}
        )
        ntz_epoch = F.unix_seconds(times.ntz_to_utc_timestamp("x"))
        assert_expression_results(
            spark, ntz_epoch, {dt.datetime(2020, 1, 1): new_year}, "timestamp_ntz"
        )


def test_extract_terms_splits_on_non_letters(spark):
    cases = {
        "It's ÉTÉ_2014: жук, no 榆砚岚!": ["été", "жук", "榆砚岚"],
        "": [],
        None: None,
    }
    assert_expression_results(spark, extract_terms(F.col("x")), cases)


def test_sql_literal_escapes_quotes_and_variable_substitution(spark):
    text = "it's \\d ${env:HOME} \\u0041 %_ \n"
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text


def test_default_rules_prefer_most_specific_browser(spark):
    cases = {
        "Mozilla/5.0 (Windows NT 10.0) Chrome/46.0 Safari/537.36 Edge/13.1": (
            "Edge",
            "Windows",
        ),
        "Mozilla/5.0 (Linux; Android 6.0) Chrome/50.0 Mobile Safari/537": (
            "Chrome Mobile",
            "Android",
        ),
        "Mozilla/5.0 (iPhone; like Mac OS X) Mobile/13E Safari/601.1": (
            "Mobile Safari",
            "iOS",
        ),
        None: ("Other", "Other"),
    }
    df = spark.createDataFrame([(agent,) for agent in cases], "agent string")
    assert {row[0]: row[1:] for row in DEFAULT_RULES.classify(df).collect()} == cases


def test_classifies_with_1000_literal_and_regex_rules(spark):
    rules = [
        ("os", f"<{n}>" if n % 2 else f"os {n};|sys/{n};", str(n)) for n in range(1000)
    ]
    cases = {
        "x <999> <7>": "7",
        "a sys/998;": "998",
        "os 10; <11>": "10",
        "OS 10;": "Other",
    }
    df = spark.createDataFrame([(agent,) for agent in cases], "agent string")
    assert (
        dict(AgentRules(rules).classify(df).drop("browser_family").collect()) == cases
    )


def test_rejects_rule_table_exceeding_max_rules(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "id AS rule_id", "'os' AS kind", "'x' AS regex", "'X' AS family_name"
    )
    with pytest.raises(ValueError, match="agent rules"):
        AgentRules.from_table(rules_df)


def generate_json_texts(count: int) -> list[str]:
    """Generate JSON objects with duplicate keys and ambiguous values, corrupting about a third."""
    rng = random.Random(1)
    values = [
        "null",
        "true",
        "false",
        "0",
        "-0",
        "-7",
        "1.0",
        "2E3",
        "1e999",
        str(2**63 - 1),
    ]
    values += [
        str(2**63),
        "[]",
        '[ "a" ]',
        "{}",
        '{"s": "inner"}',
        '"plain"',
        '"[deleted]"',
    ]
    values += [*map(json.dumps, [*values, "", "NaN", "+INF", "Infinity", "é\n\t"])]
    texts = []
    for _ in range(count):
        fields = range(rng.randrange(5))
        pairs = (
            f"{json.dumps(rng.choice('stinx'))}: {rng.choice(values)}" for _ in fields
        )
        text = "{" + ", ".join(pairs) + "}"
        if rng.random() < 0.33:
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(["", *"{}[],:\"'\\ \t0x"]) + text[index + 1 :]
            )
        texts.append(text)
    return texts + values


def test_typed_json_fields_match_strict_parser(spark):
    def parse_expected_fields(text):
        try:
            parsed = json.loads(text, parse_constant=int)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return False, None, None, None, None
        s, t, i, n = map(parsed.get, "stin")
        return (
            True,
            s if type(s) is str else None,
            str(t) if type(t) in (str, int) else None,
            i if type(i) is int and -(2**63) <= i < 2**63 else None,
            float(n) if type(n) in (int, float) else None,
        )

    field_types = [json_values.STRING, json_values.STRING_OR_INTEGER]
    field_types += [json_values.INTEGER, json_values.NUMBER]
    df = spark.createDataFrame(
        [(text,) for text in generate_json_texts(6000)], "text string"
    )
    for text, *fields in json_values.with_json_fields(
        df, "text", dict(zip("stin", field_types))
    ).collect():
        assert tuple(fields) == parse_expected_fields(text), text
