"""Secret spans against Python's own regular expressions, and random strings by hand.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re

from moodlake.llm import secrets
from moodlake.sources.tables import read_table
from tests.conftest import data_root

DOCS = "doc_id long, text string, kind string, start string"
FORMS = {
    "assign": (re.compile(r"""(?a:((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+))"""), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def expected(text):
    spans = [(m.start(), i, name, m.end()) for i, (name, (form, fits)) in enumerate(FORMS.items())
             for m in form.finditer(text or "") if fits(m)]
    listed = ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(spans))
    counts = tuple(sum(s[2] == name for s in spans) for name in FORMS)
    return (*counts, hashlib.sha256(listed.encode()).hexdigest())


def check(docs, texts):
    rows = secrets.secret_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == expected(texts[r.doc_id]), r.doc_id
    return {r.doc_id: r.spans for r in rows}


def random_string(rng, size=40):
    return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=size))


def test_patterns_and_odd_texts(spark):
    rng = random.Random(2)
    key = "AKIA" + "Z9" * 8
    texts = [None, "", "secret: token: abcdefgh", "PassWord = 'hunter22' token=short", "é漢😀 api_key:abc.def-1",
             key, key[:-1], "x" + "0f" * 12 + "g", "0f" * 11 + "0", f"token={key} apikey={'ab' * 12}",
             "token=token=abcdefgh", "paſſword=abcdefgh", "toKen=abcdefgh", "secret=abcdef " * 3000,
             "password\n=abcdefgh", "a" * 200_000, " ".join(random_string(rng, 9) for _ in range(50))]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, DOCS), dict(enumerate(texts)))


def test_random_strings_are_added_and_masked(spark):
    rng = random.Random(4)
    words = ["configuration", "manager", "default", "handler", "request", "session", "account", "value"]
    texts = {i: f"see {'_'.join(rng.choices(words, k=4))} then token={random_string(rng)}" for i in range(300)}
    hidden = random_string(rng)
    texts[1000], texts[1001] = f"the key {hidden} here", None
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts.items()], DOCS)
    spans = check(docs, texts)
    assert spans[1000] == f"random:8:{8 + len(hidden)}"
    assert not any("random" in s for i, s in spans.items() if i < 300)
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[1000].text == "the key [secret] here" and masked[1001].text is None
    assert masked[5].text == texts[5].split("token=")[0] + "[secret]" and masked[5].kind == "a"


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert secrets.secret_report(empty).count() == secrets.mask_secrets(empty).count() == 0


def test_given_table(spark):
    docs = read_table(spark, data_root("sf0.01"), "documents")
    check(docs, {r.doc_id: r.text for r in docs.collect()})


def test_texts_stay_in_place_when_few_hold_secrets(spark):
    # Made-up long names without a secret, and one made-up key.
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(20))) for i in range(1000)]
    rows.append((1000, "AKIA" + "A1B2" * 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        masked = secrets.mask_secrets(docs)
        plan = masked._jdf.queryExecution().executedPlan().toString()
        found = {r.doc_id: r.text for r in masked.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan, plan
    assert len(found) == len(rows) and found[1000] == secrets.MASK and found[0] == rows[0][1]
