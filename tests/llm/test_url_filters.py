import random
import re

from fare_ledger.llm.queries import URL_RULES, url_verdicts
from fare_ledger.llm.url_filters import apply_url_rules, build_rule_table
from tests.llm.corpus import ascii_lower, make_df, read_rows, with_conflicting_columns
from tests.support import to_multiset, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_verdict(url, rules, default="allow"):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    valid_rules = (
        (ascii_lower(h), p or "", v) for h, p, v in rules if None not in (h, v)
    )
    matching_rules = (
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in valid_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    )
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def random_host():
        return ".".join(
            rng.choices(["a", "A", "ab", "a-", "É", ""], k=rng.randint(1, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/a", "/A", "/😀", "/\n"], k=rng.randrange(5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [
        rules[0],
        (None, "/", "block"),
        ("ab.ab", None, "block"),
        ("a", "/a/a/a/a/a", None),
    ]
    urls = [
        f"x://{random_host()}{random_path()}{rng.choice(['', 'b', '?/a', '#://a'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://a:80/",
        "x://a" + "/a" * 50_000,
        *["x://a.a/"] * 800,
    ]
    rows = [*enumerate(urls), (None, urls[0]), (0, urls[0])]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "host", "winner", "place", "fact_key"
    )
    result_df = apply_url_rules(
        pages_df,
        with_conflicting_columns(make_df(spark, RULES_SCHEMA, rules), "value"),
        default="block",
    )
    assert to_multiset(
        collect_tuples(
            result_df, "page_id", "host", "path", "rule", "verdict", "winner"
        )
    ) == to_multiset(
        (page_id, *reference_url_verdict(url, rules, "block"), "mine")
        for page_id, url in rows
    )


def test_handles_empty_pages_or_rules(spark):
    no_rules_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a/b")]), build_rule_table(spark, {})
    )
    assert collect_tuples(no_rules_df) == [(1, "x://a/b", "a", "/b", None, "allow")]
    assert (
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA, []), build_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )


def test_url_verdicts_on_sample_data(spark, sample_dir):
    rules = [
        (*re.split("(?=/)", rule, maxsplit=1), verdict)
        for rule, verdict in URL_RULES.items()
    ]
    assert to_multiset(collect_tuples(url_verdicts(spark, sample_dir))) == to_multiset(
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in read_rows(sample_dir, "pages", "page_id", "url")
    )
