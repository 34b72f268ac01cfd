import pytest

from tablewright.plans import specs as S
from tablewright.plans.sql_text import fill_sql, placeholders


def test_child_fields_win_and_rule_dicts_replace_shallowly():
    template = {**S.append_only_template, "expect_all_or_drop": {"positive": "value > 0"}}
    before = {k: (dict(v) if isinstance(v, dict) else v) for k, v in template.items()}
    child = {"parent_template": template, "target_table_name": "t", "source_table_name": "s",
             "expect_all_or_drop": {"small": "value < 50"}}
    flat = S.normalize(child)
    assert flat["type"] == S.APPEND
    assert flat["expect_all_or_drop"] == {"small": "value < 50"}
    assert template == before
    flat["expect_all_or_fail"]["x"] = "true"
    assert template["expect_all_or_fail"] == {}


def test_second_child_without_rules_inherits_them():
    template = {**S.append_only_template, "expect_all_or_drop": {"positive": "value > 0"}}
    flat = S.normalize({"parent_template": template, "target_table_name": "t2", "source_table_name": "s"})
    assert flat["expect_all_or_drop"] == {"positive": "value > 0"}


def test_grandparent_chain_and_named_templates():
    base = {"type": "append_only", "comment": "from base", "source_schema": "LIVE"}
    middle = {"parent_template": base, "comment": "from middle"}
    flat = S.normalize({"parent_template": middle, "target_table_name": "t", "source_table_name": "s"})
    assert flat["comment"] == "from middle"
    assert flat["type"] == S.APPEND
    named = S.normalize({"parent_template": "sql_template", "target_table_name": "q", "sql_query": "SELECT 1"})
    assert named["type"] == S.SQL and named["args"] == {}


@pytest.mark.parametrize("alias,canonical", [("upsert", S.HISTORY), ("sql", S.SQL), ("custom", S.CUSTOM), ("CUSTOM", S.CUSTOM)])
def test_documented_type_aliases(alias, canonical):
    spec = {"type": alias, "target_table_name": "t", "source_table_name": "s", "sql_query": "SELECT 1", "function": "f"}
    assert S.normalize(spec)["type"] == canonical


def test_unknown_type_and_missing_fields_raise():
    with pytest.raises(S.SpecError, match="unknown type"):
        S.normalize({"type": "merge", "target_table_name": "t"})
    with pytest.raises(S.SpecError, match="source_table_name"):
        S.normalize({"parent_template": S.append_only_template, "target_table_name": "t"})
    with pytest.raises(S.SpecError, match="target_schema"):
        S.normalize({"parent_template": S.append_only_template, "target_table_name": "t", "source_table_name": "s",
                     "target_schema": "other"})


def test_sql_tables_reject_an_outside_source_schema():
    with pytest.raises(S.SpecError, match="source_schema"):
        S.normalize({"parent_template": "sql_template", "target_table_name": "q", "sql_query": "SELECT 1",
                     "source_schema": "other_db"})


def test_shorthand_forwards_every_option():
    spec = S.append_table_spec("t5", "src", comment="c", expect_all_or_drop={"r": "value < 5"}, quality="silver")
    flat = S.normalize(spec)
    assert flat["comment"] == "c"
    assert flat["expect_all_or_drop"] == {"r": "value < 5"}
    assert flat["quality"] == "silver"
    assert flat["type"] == S.APPEND


def test_sql_text_filling():
    assert fill_sql("SELECT '{x}' AS s", {}) == "SELECT '{x}' AS s"
    assert fill_sql("SELECT '{{x}}' AS s, {n} AS n", {"n": 1, "unused": 2}) == "SELECT '{x}' AS s, 1 AS n"
    with pytest.raises(S.SpecError, match="'t'"):
        fill_sql("SELECT * FROM {t}", {"other": 1})
    assert placeholders("SELECT * FROM {t} WHERE v < {n}") == ["t", "n"]
