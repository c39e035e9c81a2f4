"""Personal data and secrets in texts, found by labelers that vote.

Emails, addresses of hosts, payment cards and phone numbers have exact forms,
so regular expressions and checks decide.  Credentials have none: every long
mixed string is a candidate, and a pattern, a gazetteer of words and the
surrounding characters vote on it.  Expectation-maximisation estimates from the
votes alone how reliable each labeler is; the votes weighted so train a naive
Bayes classifier on the candidates' shape, which makes the final decision.
Everything on the rows is Spark SQL; what reaches the driver is one count for
each combination of votes and shape.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in output order: a pattern, a cheap test that every text with a match passes, and the check of a match.
#: Look-behinds and possessive repeats only keep long runs of digits or letters from being tried at every place;
#: runs of digits too short for a card are passed over, so a text full of numbers has few matches to check.
BASE = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]",
        "true",
    ),
    "ip": (
        r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        r"x.value rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    ),
    "card": (
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
        r"[0-9][0-9 -]{12}[0-9]",
        "length(x.digits) between 14 and 19 and aggregate(sequence(1, length(x.digits)), 0, (sum, i) -> sum + "
        "int(substr('01234567890246813579', 1 + int(substr(x.digits, -i, 1)) + if(i % 2 = 0, 10, 0), 1))) % 10 = 0",
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        "length(x.digits) between 10 and 15",
    ),
}
SECRET = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+",
    r"[0-9][A-Za-z]|[A-Za-z][0-9]",
)
CREDENTIAL_WORDS = ("api", "auth", "credential", "key", "login", "passwd", "password", "pwd", "secret", "token")

#: Votes on a candidate ``x``: 1 for a secret, 0 against it.
LABELERS = {
    "pattern": "int(x.value rlike '^([0-9a-f]{16,}|[0-9A-F]{16,}|(?=.*[a-z])(?=.*[A-Z]).{20,})$')",
    "gazetteer": f"int(lower(x.before) rlike '({'|'.join(CREDENTIAL_WORDS)})')",
    "context": "int(x.before rlike '[=:][ ]?[\"\\']?$')",
}
#: What the classifier sees of a candidate.
SHAPE = {
    "length": "least(length(x.value) div 8, 8)",
    "digits": "5 * length(x.digits) div length(x.value)",
    "letters": "int(x.value rlike '[a-z]') + 2 * int(x.value rlike '[A-Z]')",
    "beyond_f": "int(lower(x.value) rlike '[g-z]')",
    "before": "case when x.before rlike '[=:][ ]?[\"\\']?$' then 2 when x.before rlike '[A-Za-z0-9.,]$' then 1 else 0 end",
}


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def found(text: str, pattern: str, quick: str) -> Column:
    """All leftmost matches: start, end (code points), value, its digits, and 24 characters before it.

    A match ends where the lengths of all gaps and matches up to it add up to.  These sums
    are built by adding neighbours 1, 2, 4 ... places away, so a text with very many
    matches takes little more time for each.
    """
    kind = "array<struct<start:int,end:int,value:string,digits:string,before:string>>"
    pieces = (
        f"zip_with(split({text}, {_quoted(pattern)}, -1), regexp_extract_all({text}, {_quoted(pattern)}, 0), "
        "(gap, value) -> named_struct('gap', gap, 'value', value))"
    )
    ends = (
        "aggregate(sequence(0, int(log2(size(p)))), transform(p, x -> length(x.gap) + coalesce(length(x.value), 0)), "
        "(sums, k) -> transform(sums, (v, i) -> v + coalesce(get(sums, i - shiftleft(1, k)), 0)))"
    )
    match = (
        "named_struct('start', end - length(x.value), 'end', end, 'value', x.value, "
        "'digits', regexp_replace(x.value, '[^0-9]', ''), 'before', right(x.gap, 24))"
    )
    # The one-element array gives the pieces a name, so they are found once.
    return F.expr(
        f"if({text} rlike {_quoted(quick)}, cast(transform(array({pieces}), p -> "
        f"filter(zip_with(p, {ends}, (x, end) -> {match}), x -> x.value is not null))[0] as {kind}), cast(array() as {kind}))"
    )


def reliabilities(votes: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of a secret for every combination of votes, by expectation-maximisation."""
    width = len(next(iter(votes), ()))
    share, right, wrong = 0.5, [0.8] * width, [0.2] * width
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for vote in votes:
            yes, no = share, 1 - share
            for v, r, w in zip(vote, right, wrong, strict=True):
                yes, no = yes * (r if v else 1 - r), no * (w if v else 1 - w)
            chance[vote] = yes / (yes + no)
        secret = sum(n * chance[v] for v, n in votes.items())
        other = sum(votes.values()) - secret
        share = (secret + 1) / (secret + other + 2)
        for i in range(width):
            right[i] = (sum(n * chance[v] for v, n in votes.items() if v[i]) + 4) / (secret + 5)
            wrong[i] = (sum(n * (1 - chance[v]) for v, n in votes.items() if v[i]) + 1) / (other + 5)
    return chance


def classifier(rows: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> str:
    """SQL for the log-odds of a secret from a candidate's shape; rows are votes, shape and count."""
    votes: dict[tuple[int, ...], float] = defaultdict(float)
    for vote, _, count in rows:
        votes[vote] += count
    chance = reliabilities(votes)
    seen = [defaultdict(lambda: [1.0, 1.0]) for _ in SHAPE]
    total = [1.0, 1.0]
    for vote, shape, count in rows:
        for weights in (total, *(s[value] for s, value in zip(seen, shape, strict=True))):
            weights[0] += count * chance[vote]
            weights[1] += count * (1 - chance[vote])
    terms = [f"{log(total[0] / total[1])}D"]
    for (_, expression), weights in zip(SHAPE.items(), seen, strict=True):
        cases = " ".join(
            f"when {value} then {log(yes / total[0]) - log(no / total[1])}D" for value, (yes, no) in weights.items()
        )
        if cases:
            terms.append(f"case {expression} {cases} else 0D end")
    return " + ".join(terms)


def find_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``base`` and ``spans``: arrays of start, rank, end, kind and value.

    ``base`` has the kinds of ``BASE``; ``spans`` has these and the secrets that
    don't overlap them.  Both are sorted by start, then kind.  Null and empty
    texts have none.  The result has no shuffle; the classifier is trained on
    the candidates of all rows in a pass of its own.
    """
    docs = docs.drop("base", "spans")
    body = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    votes, shape = (F.expr(f"array({', '.join(e.values())})") for e in (LABELERS, SHAPE))
    candidates = body.select(F.explode(found("_text", *SECRET)).alias("x")).select(votes.alias("votes"), shape.alias("shape"))
    rows = candidates.groupBy("votes", "shape").count().collect()  # one for each combination of few values
    odds = classifier([(tuple(r["votes"]), tuple(r["shape"]), r["count"]) for r in rows])

    kinds = body.withColumns(
        {f"_{kind}": found("_text", pattern, quick) for kind, (pattern, quick, _) in BASE.items()}
        | {"_secret": found("_text", *SECRET)}
    )
    span = lambda rank, kind: f"x -> struct(x.start as start, {rank} as rank, x.end as end, '{kind}' as kind, x.value as value)"
    parts = [
        f"transform(filter(_{kind}, x -> {check}), {span(rank, kind)})" for rank, (kind, (_, _, check)) in enumerate(BASE.items())
    ]
    based = kinds.withColumn("base", F.expr(f"array_sort(concat({', '.join(parts)}))"))
    secrets = f"filter(_secret, x -> {odds} > 0 and not exists(base, b -> b.start < x.end and x.start < b.end))"
    return based.select(
        *docs.columns, "base", F.expr(f"array_sort(concat(base, transform({secrets}, {span(len(BASE), 'secret')})))").alias("spans")
    )
