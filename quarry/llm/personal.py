"""Personal data in texts: fixed patterns, then boosted trees over candidates.

Four patterns with exact rules always count. Beside them, generous patterns
propose further stretches that look like an address or a number; boosted
trees score each by its form and by what stands around it, and a threshold,
set on candidates that the trees did not see, decides.

The trees learn what the fixed patterns miss: national numbers, spaced and
spelled-out addresses. Their examples are written for the purpose, from
``FORMS`` filled with digits and names, and from the addresses and numbers of
a bounded sample of the documents, rewritten into such forms. Order numbers,
dates, prices and the like are the counterexamples. Other candidates in the
documents are of unknown kind and teach nothing. The trained trees become
plain column expressions, so that all documents are scored in the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import SPAN, find_spans, free_of, let, of_kind, replace_spans, written
from quarry.session import materialize

#: Documents (about as many) whose known data is rewritten into examples.
TRAINING_DOCS = 20_000
#: Examples made from ``FORMS`` (about as many).
MADE_EXAMPLES = 12_000
TREES, DEPTH = 10, 3
#: Share of the chosen candidates that must be right on the held-out part.
PRECISION = 0.98
SEED = 17

# Runs are possessive and start only where a match can start, so that no text
# makes them go back and forth.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# After leading zeros nothing need follow: 0 is a byte, too.
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|(?<=0))"

CANDIDATES = {
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}

#: Forms of personal data (1) and of other things (0), with what stands before
#: them. ``#`` is any digit, ``~`` a name.
FORMS = {
    1: (
        ("", "call ", "Tel. ", "phone: ", "| ", "and "),
        ("(0##) ###-####", "(###) ###-####", "0## ### ####", "0##-###-####", "###-###-####", "0### ######", "0## ## ## ## ##", "0#.##.##.##.##", "###.###.####",
         "~ [at] ~ [dot] org", "~.~ (at) ~.com", "~## [at] ~.example.org", "~ @ ~.net", "~.~@ ~.example.com", "~(at)~(dot)com", "~ [at] ~ [dot] co [dot] uk"),
    ),
    0: (
        ("", "order ", "No. ", "invoice: ", "| ", "and ", "on "),
        ("#######", "########", "1#########", "##########", "############", "################", "20##-0#-1#", "20##-1#-0# 1#", "1#.0#.20##", "0#.1#.19##", "20##.0#.2#", "20##0#1#", "19##-20##",
         "a#########", "#######f", "# ### ###", "##.###.###", "### ### ###", "978-#-##-######-#", "#.##.###.####",
         "~@~", "~ @ ~", "# @ #.##", "## @ ##", "~ (at) ~", "~ [at] ~", "~@localhost"),
    ),
}
NAMES = ("ann", "lee", "mail", "office", "j", "smith", "north", "web", "garcia", "box")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """16 to 19 digits whose check digit is right."""

    def checked(d: Column) -> Column:
        size = F.length(d)
        places = F.sequence(F.lit(1), F.greatest(size, F.lit(1)))
        each = lambda i: F.substring(d, size - i + 1, F.lit(1)).cast("int") * (2 - i % 2)
        total = F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + (each(i) % 10) + F.floor(each(i) / 10).cast("int"))
        return F.when(size.between(16, 19), total % 10 == 0).otherwise(False)

    return let(_digits(value), checked)


def fixed_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers, in this order."""
    return F.concat(
        find_spans(text, "email", EMAIL),
        find_spans(text, "ip", IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        find_spans(text, "card", CARD, passes_luhn),
        find_spans(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(8, 15)),
    )


def features(span: Column) -> Column:
    """Form and surroundings of a candidate, as numbers."""
    value, before, after = span["value"], span["before"], span["after"]
    count = lambda kind: F.length(F.regexp_replace(value, f"[^{kind}]", "")).cast("double")
    says = lambda text, pattern: text.rlike(pattern).cast("double")
    return F.array(
        F.length(value).cast("double"),
        count("0-9"), count("A-Za-z"), count("."), count("() -"),
        says(value, r"^\+"), says(value, "@"), says(value, r"[a-z]\.[a-z]"), says(value, r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"),
        says(before, r"[\p{L}\p{N}]$"), says(after, r"^[\p{L}\p{N}]"),
        says(before, r"(?i)(tel|phone|fax|mail|call|card|contact|write)\S{0,4}\s*$"),
        says(before, r"(?i)(order|invoice|item|isbn|no|nr|ref|id)\S{0,2}\s*$"),
        says(value, r"(?i)[a-z0-9-](\.| ?[(\[]dot[)\]] ?)[a-z]{2,}$"),
        says(value, r"^((19|20)[0-9]{2}[-. ][01]?[0-9][-. ][0-3]?[0-9]|[0-3]?[0-9][-. ][01]?[0-9][-. ](19|20)[0-9]{2})([^0-9]|$)"),
        says(value, r"^\(?0"), says(value, r"[0-9][ ().-]+[0-9]{2,4}[ .-][0-9]{2,4}$"), says(value, r"^97[89]"), says(value, r"[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$"),
    )


@dataclass
class CandidateModel:
    """Trees as column expressions, and the least score for each kind."""

    trees: list[tuple[float, str]] = field(default_factory=list)
    least: dict[str, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        """The sum of what the trees say about a candidate."""

        def summed(x: Column) -> Column:
            total = F.lit(0.0)
            for weight, tree in self.trees:
                total = total + weight * _branch(iter(tree.strip().splitlines()), x)
            return total

        return let(features(span), summed)

    def chosen(self, candidates: Column) -> Column:
        """The candidates whose score reaches the threshold of their kind."""
        if not self.least:
            return F.array().cast(f"array<{SPAN}>")
        least = F.create_map(*(F.lit(x) for pair in self.least.items() for x in pair))
        return F.filter(candidates, lambda s: F.coalesce(self.score(s) >= least[s["kind"]], F.lit(False)))


def _branch(lines, x: Column) -> Column:
    """A column from a tree's printed form: ``If`` a feature is small, one
    branch, ``Else`` another, down to ``Predict``."""
    line = next(lines)
    if "Predict:" in line:
        return F.lit(float(line.rpartition(":")[2]))
    number, limit = re.search(r"feature (\d+) <= ([-.\dE]+)", line).groups()
    small = _branch(lines, x)
    next(lines)
    return F.when(x[int(number)] <= float(limit), small).otherwise(_branch(lines, x))


def _candidates(text: Column) -> Column:
    return F.concat(*(find_spans(text, kind, pattern) for kind, pattern in CANDIDATES.items()))


def made_examples(spark: SparkSession) -> DataFrame:
    """Invented data in all ``FORMS``: ``label``, ``before``, ``value`` and ``after``."""
    texts = lambda values: F.array(*map(F.lit, values))
    forms = [
        F.struct(F.lit(float(label)).alias("label"), texts(starts).alias("starts"), F.lit(form).alias("form"))
        for label, (starts, all_) in FORMS.items() for form in all_
    ]
    pick = lambda i, size: F.pmod(F.xxhash64("id", "form", i), F.lit(size)).cast("int")
    filled = F.transform(F.split("form", ""), lambda c, i: F.when(c == "#", pick(i, 10).cast("string")).when(c == "~", texts(NAMES)[pick(i, len(NAMES))]).otherwise(c))
    rows = spark.range(0, MADE_EXAMPLES // len(forms), 1, 1).select("id", F.inline(F.array(*forms)))
    before = F.col("starts")[F.pmod("id", F.size("starts")).cast("int")]
    return rows.select("label", before.alias("before"), F.array_join(filled, "").alias("value"), F.lit(" now").alias("after"))


def rewritten_examples(docs: DataFrame, text: str) -> DataFrame:
    """An e-mail address and a phone number of each document in forms that the
    fixed patterns miss, where they stood; columns as in :func:`made_examples`."""
    known = fixed_spans(F.col(f"`{text}`"))
    first = lambda spans, kind: F.slice(F.filter(spans, lambda s: s["kind"] == kind), 1, 1)
    spans = docs.select(F.explode(let(known, lambda k: F.concat(first(k, "email"), first(k, "phone")))).alias("s")).select("s.*")
    spelled = F.replace(F.replace("value", F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
    national = F.regexp_replace("value", r"^\+[0-9]{1,3}[ .-]*", "")
    return spans.select(F.lit(1.0).alias("label"), "before", F.when(F.col("kind") == "email", spelled).otherwise(national).alias("value"), "after")


def fit_candidates(docs: DataFrame, text: str = "text") -> CandidateModel:
    """Train on made examples and on known data of about ``TRAINING_DOCS``
    documents. A third of the examples sets the thresholds."""
    rows = max(docs.count(), 1)
    some = docs.sample(min(1.0, TRAINING_DOCS / rows), seed=SEED)
    written_out = made_examples(docs.sparkSession).unionByName(rewritten_examples(some, text))
    begin = F.length("before")
    found = (
        written_out.select("label", begin.alias("begin"), (begin + F.length("value")).alias("stop"), _candidates(F.concat("before", "value", "after")).alias("spans"))
        .select("label", "begin", "stop", F.explode("spans").alias("span"))
        .where("span.start < stop and begin < span.end")
        .select("span", "label", (F.xxhash64("span") % 3 == 0).alias("held_out"))
    )
    examples = materialize(found, "candidates")
    vectors = examples.where("not held_out").select("label", array_to_vector(features(F.col("span"))).alias("features"))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(vectors)
    trees = [t.toDebugString.partition("\n")[2] for t in fitted.trees]
    model = CandidateModel(list(zip(map(float, fitted.treeWeights), trees)))
    # As many rows as the trees tell values apart.
    scores = (
        examples.where("held_out")
        .groupBy(F.col("span.kind").alias("kind"), F.round(model.score(F.col("span")), 6).alias("score"))
        .agg(F.sum("label").alias("right"), F.count("label").alias("all"))
        .orderBy("kind", F.desc("score")).collect()
    )
    sums: dict[str, list[float]] = {}
    for row in scores:
        right, every = sums.get(row.kind, (0.0, 0))
        right, every = sums[row.kind] = [right + row.right, every + row["all"]]
        if right >= PRECISION * every:
            model.least[row.kind] = row.score - 1e-6
    return model


def personal_spans(docs: DataFrame, model: CandidateModel, text: str = "text") -> DataFrame:
    """Add ``fixed_spans`` and ``added_spans``; added ones overlap no fixed ones.

    NULL and empty texts have none. Columns of these names are replaced.
    """
    content = F.col(f"`{text}`")
    found = docs.withColumns({"fixed_spans": fixed_spans(content), "added_spans": _candidates(content)})
    return found.withColumn("added_spans", free_of(model.chosen(F.col("added_spans")), F.col("fixed_spans")))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind,
    such as ``[EMAIL]``; rows and columns stay as they are."""
    spans = personal_spans(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{text}`").alias("text")),
        fit_candidates(docs, text),
    )
    clean = replace_spans(F.col("text"), F.concat("fixed_spans", "added_spans"))
    return spans.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All personal data in the whole text of every document: counts of the
    fixed kinds, a digest of their places, and the places of all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = personal_spans(docs, fit_candidates(docs)).drop("text")
    fixed = F.col("fixed_spans")
    return spans.select(
        "doc_id",
        *(of_kind(fixed, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.concat(fixed, "added_spans")).alias("spans"),
    )
