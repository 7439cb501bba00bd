"""Groups documents whose sets of word shingles are similar, without comparing all pairs.

1. Each document becomes its set of distinct shingles (hashed). Documents with equal
   sets form a class and go on as one.
2. The documents of each shingle are counted. A shingle that only one class has can
   never be shared; it only uses up the differences that a similar pair may have.
3. Shingles are ordered from rare to frequent. A document's prefix is the shortest
   start of that order that must meet the prefix of every similar document. Rare
   shingles are indexed alone. Frequent ones are divided into small groups, the prefix
   is extended by one shingle for each group, and pairs within a group are indexed:
   two similar documents then share a rare shingle or a pair. Most documents have
   more unshared shingles than a similar pair may have, and so are not indexed at all.
4. Within an entry of the index, everyone is first compared with one pivot: a set with
   few shingles of its own, as the source of edited copies has. Components of the links
   found are then merged, which settles a large group of copies at about one comparison
   a member and entry. Of the pairs that are still apart, only those go on whose
   differences can be few enough: the shingles that each set has alone and the bits in
   which the parity sketches of the others differ are a lower bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import exchange
from pitwall.llm.components import components
from pitwall.llm.memory import tidy
from pitwall.llm.text import grams, mix, slices

_HELD = 3 << 19
#: Shingles of at least two to this power documents count as frequent.
_FREQUENT = 4


def _shingle_sets(texts, n: int) -> list[np.ndarray]:
    starts, ends, firsts = texts.words()
    tokens, begins = grams(texts.hashes(starts, ends), firsts, n)
    return [np.unique(tokens[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def _prefix_entries(tokens: np.ndarray, power: np.ndarray, size: int, similar: tuple[int, int]) -> np.ndarray:
    """Index entries of a set of `size` shingles, of which `tokens` occur in other sets too.

    `power` is the binary logarithm of each token's number of sets.
    """
    num, den = similar
    allowed = size - -(-num * size // den)  # shingles that a similar set may lack
    needed = allowed + 1 - (size - len(tokens))
    if needed <= 0 or size < 2:
        return np.zeros(0, np.uint64)
    order = np.lexsort([tokens, power])
    tokens, frequent = tokens[order], power[order] >= _FREQUENT
    entries = []
    # A similar set may be smaller, with another number of groups: its entries are made as well.
    for scale in {size.bit_length(), (-(-num * size // den)).bit_length()}:
        groups = max(1, (den - num) * (1 << scale >> 1) // (2 * den))
        group = np.where(frequent, mix(tokens) % np.uint64(groups), np.arange(len(tokens)) + groups)
        first = np.zeros(len(tokens), bool)
        first[np.unique(group, return_index=True)[1]] = True
        counted = np.cumsum(~(first & frequent))
        end = int(np.searchsorted(counted, needed)) + 1
        salt = np.uint64(scale) << np.uint64(48)
        entries.append(mix(tokens[:end][~frequent[:end]] + salt))
        held = np.flatnonzero(frequent[:end])
        for one in np.unique(group[held]):
            own = mix(tokens[held[group[held] == one]])
            a, b = np.triu_indices(len(own), 1)
            entries.append(mix((own[a] ^ own[b]) + salt))
    return np.unique(np.concatenate(entries))


def _parity(tokens: np.ndarray, size: int) -> np.ndarray:
    """Bits, 64 a word, that tell which of as many buckets hold an odd number of the tokens.

    Two sets differ in at least as many tokens as their sketches differ in bits. A sketch
    has more bits than the set has shingles, up to 4096: with much fewer, long sets that
    differ widely would look alike.
    """
    bits = 64 << min(max(size.bit_length() - 6, 0), 6)
    odd = np.bincount((mix(tokens) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ; if one has twice the words, its halves are laid over each other."""
    words = F.least(F.size(a), F.size(b))
    differ = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    folded = lambda x: F.when(F.size(x) == words, x).otherwise(differ(F.slice(x, 1, words), F.slice(x, words + 1, words)))
    return F.aggregate(differ(folded(a), folded(b)), F.lit(0), lambda n, word: n + F.bit_count(word))


def _sets(docs: DataFrame, n: int, similar: tuple[int, int]) -> DataFrame:
    """One row per document: size and key of its set; its shared shingles, their sketch and the index entries, if it has any."""
    parts = exchange.partitions(docs.sparkSession)

    def shingle(batches):
        def read():
            for batch in batches:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for texts in slices(batch.column("text"), lower=True):
                    sets = _shingle_sets(texts, n)
                    own = ids[texts.first : texts.first + len(texts)]
                    sizes = np.array([len(x) for x in sets], np.int64)
                    all_of = np.concatenate(sets)
                    ends = np.concatenate([[0], np.cumsum(sizes)])
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(all_of + np.uint64(1)))])
                    yield {"token": all_of, "doc": np.repeat(own, sizes)}, {"id": own, "size": sizes, "key": mix(total[ends[1:]] - total[ends[:-1]])}

        def flush(held):
            tokens, sets = ({name: np.concatenate([x[i][name] for x in held]) for name in held[0][i]} for i in (0, 1))
            order = np.lexsort([sets["id"], sets["size"], sets["key"]])
            same = np.append(False, (np.diff(sets["key"][order]) == 0) & (np.diff(sets["size"][order]) == 0))
            sent, repeated = np.zeros((2, len(order)), bool)  # rows whose set, or whose document, this task sends already
            sent[order] = same
            repeated[order] = same & (np.diff(sets["id"][order], prepend=0) == 0)
            tokens = {name: x[np.repeat(~sent, sets["size"])] for name, x in tokens.items()}
            sets = {name: x[~repeated] for name, x in sets.items()}
            one = exchange.dealt(exchange.part_of(tokens["token"], parts), tokens | {"token": exchange.narrow(tokens["token"])})
            two = exchange.dealt(exchange.document_part(sets["id"], parts), sets)
            none = lambda rows, k: [pa.nulls(len(rows), pa.binary())] * k
            names = ["part", "token", "doc", "id", "size", "key"]
            yield pa.RecordBatch.from_arrays([*one.columns, *none(one, 3)], names)
            yield pa.RecordBatch.from_arrays([two[0], *none(two, 2), *two.columns[1:]], names)

        held, count = [], 0
        for found in read():
            held.append(found)
            count += len(found[0]["token"]) + len(found[1]["id"])
            if count >= _HELD:
                yield from flush(held)
                held, count = [], 0
        if held:
            yield from flush(held)

    def count(batches):
        held, names = [], ["part", "token", "doc", "power", "id", "size", "key"]
        for batch in batches:
            own = batch.filter(batch.column("id").is_valid())  # sizes and keys only pass through
            yield pa.RecordBatch.from_arrays([own.column("part"), *[pa.nulls(len(own), pa.binary())] * 3, *(own.column(x) for x in names[4:])], names)
            held.append(batch.select(["token", "doc"]))
        x = exchange.gathered(held, {"token": np.uint8, "doc": np.int64})
        token, doc = exchange.widened(x["token"]), x["doc"]
        order = np.argsort(token, kind="stable")
        token, doc = token[order], doc[order]
        starts = np.flatnonzero(np.diff(token, prepend=~token[:1]))
        many = np.diff(np.append(starts, len(token)))
        power = np.repeat(np.log2(many).astype(np.uint8), many)
        token, doc, power = token[power > 0], doc[power > 0], power[power > 0]
        out = exchange.dealt(exchange.document_part(doc, parts), {"token": exchange.narrow(token), "doc": doc, "power": power})
        yield pa.RecordBatch.from_arrays([*out.columns, *[pa.nulls(len(out), pa.binary())] * 3], names)

    def index(batches):
        x = exchange.gathered(batches, {"token": np.uint8, "doc": np.int64, "power": np.uint8, "id": np.int64, "size": np.int64, "key": np.int64})
        order = np.argsort(x["doc"], kind="stable")
        doc, token, power = x["doc"][order], exchange.widened(x["token"])[order], x["power"][order]
        ids, one, rows = np.unique(x["id"], return_index=True, return_counts=True)
        sizes, keys = x["size"][one], x["key"][one]
        first, end = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        for some in np.array_split(np.arange(len(ids)), 1 + len(ids) // 2000):
            tokens, entries, sketches = [], [], []
            for i in some:
                own, powers = token[first[i] : end[i]], power[first[i] : end[i]]
                if rows[i] > 1:  # several tasks had a row of this document
                    own, at = np.unique(own, return_index=True)
                    powers = powers[at]
                entry = _prefix_entries(own, powers, int(sizes[i]), similar)
                entries.append(entry.view(np.int64))
                tokens.append(own.view(np.int64) if len(entry) else None)
                sketches.append(_parity(own, int(sizes[i])) if len(entry) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(sizes[some]), pa.array(keys[some]), pa.array(tokens, pa.list_(pa.int64())), pa.array(entries, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "size", "key", "tokens", "entries", "sketch"])

    sent = exchange.exchanged(docs.mapInArrow(tidy(shingle), exchange.schema("token", "doc", "id", "size", "key")))
    counted = sent.mapInArrow(tidy(count), exchange.schema("token", "doc", "power", "id", "size", "key"))
    return exchange.exchanged(counted).mapInArrow(tidy(index), "doc_id long, size long, key long, tokens array<bigint>, entries array<bigint>, sketch array<bigint>")


def _similar(pairs: DataFrame, sets: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""
    num, den = similar
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("tokens").alias(f"{name}_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both * (den + num) >= (F.col("a_size") + F.col("b_size")) * num).select("a", "b"))


def similar_groups(docs: DataFrame, words: int = 5, similar: tuple[int, int] = (4, 5)) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    A document's set holds its distinct shingles of `words` words; one with fewer words
    has its whole sequence as its only shingle, one without words or text has none and
    is linked with nothing. Two documents are linked when shared shingles make up at
    least `similar` (numerator, denominator; over a half) of the shingles of both, and
    `component_id` is the smallest doc_id that links lead to. Words are parted by
    ASCII white space, A-Z lower-cased. Rows without a doc_id are left out; rows that
    repeat one must repeat its text, and count once.
    """
    num, den = similar
    if not den < 2 * num <= 2 * den:
        raise ValueError("similar must be over a half and at most one")
    sets = _sets(docs.select("doc_id", "text").where("doc_id is not null"), words, similar).checkpoint()
    classes = sets.where("size > 0").groupBy("key", "size").agg(F.min("doc_id").alias("first"))
    firsts = sets.where("size(entries) > 0").join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
    alone = (F.col("size") - F.size("tokens")).alias("alone")
    entries = firsts.select("doc_id", "size", alone, F.explode("entries").alias("entry"))
    # Pivots follow one order everywhere, so that most entries of a group agree on theirs.
    pivots = entries.groupBy("entry").agg(F.min(F.struct("alone", F.xxhash64("doc_id").alias("h"), F.col("doc_id").alias("a"), F.col("size").alias("a_size"))).alias("p"), F.count("*").alias("n"))
    members = entries.drop("alone").join(pivots.where("n > 1").select("entry", "p.a", "p.a_size"), "entry").checkpoint()
    sizes_fit = lambda a, b: (F.least(a, b) * den >= F.greatest(a, b) * num)
    pairs = members.where("doc_id <> a").where(sizes_fit(F.col("a_size"), F.col("size"))).select("a", F.col("doc_id").alias("b")).distinct()
    merged = components(_similar(pairs, firsts, similar).checkpoint())

    label = members.join(merged, members.doc_id == merged.node, "left").select("entry", "doc_id", "size", "a", F.coalesce("component", "doc_id").alias("label"))
    hub = merged.select(F.col("node").alias("a"), F.col("component").alias("hub"))
    label = label.join(hub, "a", "left").withColumn("apart", F.col("label") != F.coalesce("hub", "a"))
    traits = firsts.select("doc_id", "sketch", alone)
    unsettled = (label.where("doc_id <> a").join(label.where("apart").select("entry").distinct(), "entry", "left_semi")
                 .join(traits, "doc_id").select("entry", "doc_id", "size", "label", "apart", "sketch", "alone"))
    left = unsettled.where("apart").select("entry", *(F.col(x).alias(f"a_{x}") for x in ("doc_id", "size", "label", "sketch", "alone")))
    differences = F.col("a_alone") + F.col("alone") + _differing_bits(F.col("a_sketch"), F.col("sketch"))
    # Of two that are both apart from the pivot, one order is enough.
    more = (left.join(unsettled, "entry").where("a_label <> label and (not apart or a_doc_id < doc_id)")
            .where(sizes_fit(F.col("a_size"), F.col("size")))
            .where(differences * (den + num) <= (F.col("a_size") + F.col("size")) * (den - num))
            .select(F.col("a_doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    merged = components(merged.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(_similar(more, firsts, similar)))

    groups = classes.join(merged, F.col("first") == F.col("node"), "left").select("key", "size", F.coalesce("component", "first").alias("component"))
    return (sets.select("doc_id", "size", "key").join(groups, ["key", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, similar=(9, 10))
