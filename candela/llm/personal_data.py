"""Personal data: find it, find the words that give it away, and replace both.

Four kinds have a fixed form: e-mail addresses, IP addresses, card numbers and phone
numbers.  Each distinct one is a protected entity.  A word can reveal an entity
without naming it, such as a rare name at the head of letters that end in one phone
number.  So the corpus is asked how much a word tells about an entity: the pointwise
mutual information of both, as a share of the entity's own information.  They occur
together in every document that has both, however far apart.  Words that reach
``disclosure`` in at least ``contexts`` different texts are replaced wherever they
occur.  Copies of one text count as one.

All counts cover all documents.  Null texts count as empty; redacted, they stay null.
"""

import re
from collections import Counter
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from candela.llm.common import slices, stored, with_computed

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
WORDS = regex.compile(r"\p{L}{3,}")

KINDS = ["email", "ip", "card", "phone", "term"]
CONTEXTS = 3
DISCLOSURE = 0.95
BLOCK_TERMS = 300_000
MEMO_PAIRS = 300_000
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str):
    """Leftmost addresses.  The search goes from the ``@`` back, so long runs of name characters cost no more than others."""
    last = 0
    for host in EMAIL_HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < host.start():
            last = host.end()
            yield "email", start, last


def entities(text: str | None) -> list[tuple[str, int, int]]:
    """The spans of the four fixed kinds, by kind and then by place; the end is exclusive."""
    if not text:
        return []
    found = list(emails(text)) if "@" in text else []
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in DIGITS.finditer(text):
        if 13 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return found


def tally(docs: DataFrame, text: str, contexts: int, start) -> DataFrame:
    """Per entity and term that ``start()(content)`` gives: the number of documents, and of different texts as far as ``contexts``.

    Every task adds up its own documents first, and passes on no more texts than it takes to reach ``contexts``.
    """
    def run(batches):
        pairs, counts, places = start(), Counter(), {}

        def table():
            columns = [[e for e, _ in counts], [t for _, t in counts], list(counts.values()), [list(places[pair]) for pair in counts]]
            made = [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())))]
            return pa.RecordBatch.from_arrays(made, names=["entity", "term", "n", "places"])

        for batch in batches:
            for part in slices(batch, text):
                for content in part.column(text).to_pylist():
                    if found := pairs(content):
                        place = hash_text(content)
                        counts.update(found)
                        for pair in found:
                            if len(seen := places.setdefault(pair, set())) < contexts:
                                seen.add(place)
                    if len(counts) > MEMO_PAIRS:
                        yield table()
                        counts.clear()
                        places.clear()
        yield table()

    return (docs.select(text).mapInArrow(run, "entity string, term string, n long, places array<long>").groupBy("entity", "term")
            .agg(F.sum("n").alias("n"), F.least(F.size(F.array_distinct(F.flatten(F.collect_list("places")))), F.lit(contexts)).alias("places"))
            .where(F.col("places") >= contexts).drop("places"))


def entities_of(content: str | None) -> set[str]:
    return {f"{kind}:{content[start:end].lower()}" for kind, start, end in entities(content)}


def shared_documents(docs: DataFrame, text: str, contexts: int, known: DataFrame) -> DataFrame:
    """Per given entity and word, in how many documents both occur (``both``), if they do in enough different texts."""
    result = docs.sparkSession.createDataFrame([], "entity string, term string, n long")
    for block in blocks(known):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared):
            def pairs(content):
                own = entities_of(content) & shared.value
                return {(entity, word) for word in set(WORDS.findall(content.lower())) for entity in own} if own else own

            return pairs

        result = result.unionByName(tally(docs, text, contexts, start))
    return result.withColumnRenamed("n", "both")


def hash_text(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text.encode()) - 2**63


def blocks(terms: DataFrame):
    """The words of a one-column table in sets of bounded size, each small enough to broadcast."""
    block = set()
    for (term,) in terms.toLocalIterator():
        block.add(term)
        if len(block) == BLOCK_TERMS:
            yield frozenset(block)
            block = set()
    if block:
        yield frozenset(block)


def document_counts(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """In how many documents each of the given words occurs."""
    result = docs.sparkSession.createDataFrame([], "term string, n long")
    for block in blocks(terms):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches, shared=shared):
            counts = Counter()
            for batch in batches:
                for part in slices(batch, text):
                    for content in part.column(text).to_pylist():
                        counts.update(shared.value.intersection(WORDS.findall((content or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        result = result.unionByName(docs.select(text).mapInArrow(run, "term string, n long"))
    return result.groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(docs: DataFrame, text: str = "text", contexts: int = CONTEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """The words that reveal a protected entity, with how strongly they do."""
    # Words can't share more different texts with an entity than there are with it.
    held = stored(tally(docs, text, contexts, lambda: lambda content: {(entity, "") for entity in entities_of(content)}).select("entity", F.col("n").alias("held")))
    pairs = stored(shared_documents(docs, text, contexts, held.select("entity")))
    known = document_counts(docs, text, pairs.select("term").distinct())
    total = F.lit(float(docs.count()))
    share = F.log(F.col("both") / F.greatest("n", "both"))
    information = F.greatest(F.log(total / F.col("held")), F.lit(1e-9))
    return (pairs.join(held, "entity").join(known, "term").withColumn("disclosure", 1 + share / information)
            .where(F.col("disclosure") >= disclosure).groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def find(docs: DataFrame, text: str = "text", name: str = "spans", terms: DataFrame | None = None) -> DataFrame:
    """``docs`` plus the spans of personal data in each text, by kind and place, in code points."""
    terms = stored((revealing_terms(docs, text) if terms is None else terms).select("term"))
    fields = [StructField(name, ArrayType(SPAN))]
    result = None
    for block in chain(blocks(terms), [frozenset()]):
        if result is not None and not block:
            break
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def start(shared=shared, first=result is None):
            def spans(content):
                base = entities(content) if first else []
                if not content or not shared.value or shared.value.isdisjoint(WORDS.findall(content.lower())):
                    return base
                return base + [("term", *m.span()) for m in WORDS.finditer(content) if m[0].lower() in shared.value]

            return lambda texts: [[spans(x) for x in texts]]

        if result is None:
            result = with_computed(docs, text, fields, start)
        else:
            more = with_computed(result, text, [StructField("_terms", fields[0].dataType)], start)
            result = more.withColumn(name, F.concat(name, "_terms")).drop("_terms")
    return result


def replace(text: str | None, spans) -> str | None:
    """The text with its kind in place of each span, such as ``[EMAIL]``; spans that overlap count as one."""
    if text is None:
        return None
    parts, last = [], 0
    for start, negative_end, kind in sorted((span["start"], -span["end"], span["kind"]) for span in spans or ()):
        if start >= last:
            parts += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, -negative_end)
    return "".join(parts) + text[last:]


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing words replaced by their kinds; every row and column stays."""
    found = find(docs, text, "_spans")
    schema = docs.schema

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                column = [replace(x, spans) for x, spans in zip(part.column(text).to_pylist(), part.column("_spans").to_pylist())]
                at = part.schema.get_field_index(text)
                yield part.set_column(at, part.schema.field(at), pa.array(column, part.schema.field(at).type)).select(schema.names)

    return found.select(*schema.names, "_spans").mapInArrow(run, schema)
