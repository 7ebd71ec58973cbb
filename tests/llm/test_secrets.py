"""All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.secrets import assigned_literals, find_secrets, secrets

PIECES = ["password", "PASSWD", "Secret", "token", "api_key", "apikey", "AKIA", "ABCD1234", "deadbeef", "0" * 12, "=", ":", " ", '"', "'", "x", "é", "ſ", "\n", "+"]


def plain(text):
    out = []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""", text):
        out += [("assign", m.start(), m.end())] * (len(m[2]) > 5)
    out += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    out += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return sorted(out, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_patterns_are_kept(text):
    assert [(s.kind, s.start, s.end) for s in secrets(text) if s.kind != "literal"] == plain(text)


def literals(text):
    return sorted(text[s.start : s.end] for s in assigned_literals(text))


def test_literals_by_name():
    assert literals('db_pwd = "k9!fQ2#zLm"') == ["k9!fQ2#zLm"]
    assert literals('{"clientCredential": "Zx81-qq07-LmNo"}') == ["Zx81-qq07-LmNo"]
    assert literals('colour = "k9!fQ2#zLm"') == []
    assert literals('password = "changeme"') == literals("the token: nothing") == []


def test_constants_reach_sensitive_names():
    assert literals('A = "k9!fQ2"\nB = A + "#zLm7"\nauth_secret = B') == ["#zLm7", "k9!fQ2"]


def test_typed_and_chained_assignments():
    for before in (
        "password: str = ", "signing_key: String = ", "password:str=", "password: str= ", "else: api_secret = ", "a = auth_secret = ",
        "auth_secret = a = ", "a=auth_secret=", "a=auth_secret= ", "const API_KEY: &'static str = ", "apiKey: string | undefined = ",
        "password: Optional[str] = ", "let password: String? = ", "pwd: std::string::String = ", "INFO: db_pwd: ",
    ):
        assert literals(before + '"k9!fQ2#zLm"') == ["k9!fQ2#zLm"], before
    assert literals('name: str = "k9!fQ2#zLm"\ndef login(password: str): pass') == []
    assert literals('label: some words, pwd = "k9!fQ2#zLm"') == ["k9!fQ2#zLm"]
    assert literals("PASSWORD=p4ss=w0rdXy") == ["p4ss=w0rdXy"] and literals('API_KEY=Zm9vYmE= "image"') == ["Zm9vYmE="]


def test_subscripts_brackets_blocks_and_elements():
    for before, after in (
        ("config['auth_secret'] = '", "'"), ('os.environ["DB_PWD"] = "', '"'), ('db_pwd = """', '"""'), ("db_pwd = '''", "'''"),
        ('db_pwd = ("', '")'), ('db_pwd = [\n  "', '",\n]'), ('accounts = {"db_pwd": "', '"}'), ("a" * 300 + '_db_pwd = "', '"'),
        ("<db_pwd>", "</db_pwd>"), ('<add key="DB_PWD" value="', '"/>'), ('<string name="db_pwd">', "</string>"),
    ):
        assert literals(before + "k9!fQ2#zLm" + after) == ["k9!fQ2#zLm"], before
    assert literals('db_pwds = {"auth_secret": ["k9!fQ2#zLm", "Zx81-qq07-LmNo"]}') == ["Zx81-qq07-LmNo", "k9!fQ2#zLm"]
    assert literals('token_kinds = ["access", "refresh"]') == literals('<td id="token">some Plain words</td>') == []


def test_unclosed_quotes_and_brackets_take_linear_time():
    start = time.process_time()
    for piece in ('a = """ ', 'a=["', 'k=["x",', 'key="a" ', "<a", "a_"):
        secrets(piece * 50000)
    assert time.process_time() - start < 10


def test_long_values_are_whole():
    key = "".join(random.Random(1).choices(string.ascii_letters + string.digits + "+/", k=20000)) + "xXx" + "Q7"
    assert literals(f'signing_key = "{key}"') == literals(f"SIGNING_KEY={key}") == literals(f'K = "{key}"\nauth_secret = K') == [key]
    parts = [key[i : i + 8] for i in range(0, 800, 8)]
    assert literals("db_pwd = " + " + ".join(f'"{p}"' for p in parts)) == sorted(parts)
    assert literals(f'K = "old-Value-17"\nK = "{key}"\ndb_pwd = K') == [key]


def test_placeholders_make_up_most_of_a_value():
    for value in ("your-password-here", "changeme123", "xxxxxxxx-1234", "<your token>", "${DB_PASSWORD}", "{{ db_password }}", "example_key"):
        assert literals(f'db_pwd = "{value}"') == [], value


def test_doubling_constants_take_linear_time():
    start = time.process_time()
    assert literals('a = "k9!fQ2#zLm"\n' + "a = a + a\n" * 20000 + "db_pwd = a") == ["k9!fQ2#zLm"]
    assert time.process_time() - start < 5


def test_rows(spark):
    rows = [(1, None), (1, ""), (None, "password=abcdef1"), (2, "é token: " + "Q7x" * 50000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as spans")
    got = sorted(find_secrets(df).collect(), key=lambda r: (r.doc_id or 0, len(r.spans)))
    assert [(r.doc_id, [tuple(s) for s in r.spans if s.kind == "assign"]) for r in got] == [
        (None, [("assign", 0, 16)]), (1, []), (1, []), (2, [("assign", 2, 9 + 150000)])]
    assert find_secrets(df.limit(0)).count() == 0
