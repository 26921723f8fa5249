"""Test token-indexed URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

from tarnhouse.llm.jobs import URL_RULES
from tarnhouse.llm.url_filter import index_rules, apply_url_rules
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import assert_rows

RULES_SCHEMA = "rule string, verdict string"


def test_parses_urls_and_applies_longest_matching_rule(frame):
    long_path = "/en/" + "x" * 100_000
    expected = [
        (
            "https://WWW.Example.com/en/1?a=/b#c",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://blog.example.com/en/",
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.net/es/\n://com/", "É.net", "/es/\n://com/", "net/es/", "block"),
        ("http://a.org/x.net/es/", "a.org", "/x.net/es/", None, "allow"),
        ("http://a.org/(a+b)[$", "a.org", "/(a+b)[$", "org/(a+b)[$", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    edge_case_rules = [
        ("org/(a+b)[$", "allow"),
        ("org/(a+b)[$", "block"),
        (None, "block"),
        ("", "block"),
        ("org", None),
    ]
    rules_df = with_clashing_columns(
        frame(RULES_SCHEMA, *URL_RULES.items(), *URL_RULES.items(), *edge_case_rules)
    )
    result_df = apply_url_rules(
        with_clashing_columns(frame("url string", *(row[:1] for row in expected))),
        rules_df,
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), expected)
    assert_columns_preserved(result_df)


def test_indexed_wildcard_rules_match_brute_force(frame):
    rng = random.Random(0)

    def random_address(*extra_tokens: str) -> str:
        tokens = ["a", "ab", "b", "ba", "c-a", *extra_tokens]
        path = "/".join(["", *rng.choices(tokens, k=rng.randint(0, 2))])
        return ".".join(rng.choices(tokens, k=rng.randint(1, 3))) + path

    def rule_matches(rule: str, address: str) -> bool:
        (host, *path), (rule_host, *rule_path) = address.partition("/"), rule.partition(
            "/"
        )
        return fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
            "".join(path), "".join(rule_path) + "*"
        )

    rules = [
        (random_address("*", "a*", "*b"), rng.choice(["allow", "block"]))
        for _ in range(200)
    ]
    expected = []
    for address in (random_address() for _ in range(400)):
        matches = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if rule_matches(rule, address)
        ]
        expected.append(
            (f"http://{address}", *max(matches, default=(0, "block", None))[1:])
        )
    result_df = apply_url_rules(
        frame("url string", *(row[:1] for row in expected)),
        frame(RULES_SCHEMA, *rules),
        otherwise="block",
    )
    assert_rows(result_df.select("url", "verdict", "rule"), expected)


def test_rules_are_indexed_by_rarest_complete_token(frame):
    addresses_df = frame(
        "address string", ("shop.com/en/",), ("news.com/en/",), ("news.com/de/",)
    )
    rules_df = frame(
        RULES_SCHEMA,
        *(
            (rule, "block")
            for rule in ("shop.com/en/", "news.com/de/", "com/unseen", "*ads*")
        ),
    )
    indexed_df = index_rules(rules_df, addresses_df).select("rule", "token")
    assert_rows(
        indexed_df,
        [
            ("shop.com/en/", "shop"),
            ("news.com/de/", "de"),
            ("com/unseen", "com"),
            ("*ads*", ""),
        ],
    )
