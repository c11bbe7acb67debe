"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that
follow it. Each table contributes one customer to the shared root restaurant, which backs off to a uniform
distribution over the vocabulary plus one unknown word. A token's probability is its predictive probability
averaged over several Gibbs samples of the seating arrangement. Rare words and bigrams are never pruned.

Nothing corpus-sized is broadcast or collected. The work is partitioned into three kinds of bounded-size groups,
which exchange messages (see ``parcels``):

- a *block* holds a batch of documents, and deduplicates its words and bigrams before sending them;
- a *word shard* assigns IDs to the words that hash to it, counts them and samples their root table counts;
- a *pair shard* counts the bigrams that hash to it and samples their table counts. Hashing the whole bigram
  spreads a frequent context across all shards, which avoids skew.

Seating arrangements are sent as *excess counts* (customers minus tables), the number of customers who joined an
occupied table. This is always zero for a singleton bigram, so the sampler can skip most of the model.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.corpus import (
    doc_id,
    limit_arrow_batch_size,
    rebatch_by_text_size,
    text_or_empty,
)
from delaylab.llm.hashing import mix_bits
from delaylab.llm.parcels import (
    MESSAGE_SCHEMA,
    TOTALS_KIND,
    Inbox,
    Message,
    sum_totals,
    gather_responses,
    process_messages,
    concat_payloads,
    filter_by_kind,
    partition_by_address,
    pack,
    relay_messages,
    group_indices_by_address,
)
from delaylab.llm.seating import PitmanYor
from delaylab.llm.staging import StagingArea
from delaylab.operators.ranking import running_total
from delaylab.workspace import checkpoint

BLOCK_BYTES = 8 * 1024 * 1024
# Sentinel that ends every document and is the context of its first word. Safe because words are never empty.
END_TOKEN = b""
# Gamma draws are summed in fixed point, as integer multiples of this unit, so the total is order-independent.
WEIGHT_UNIT = 2**-12
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both model levels and Gibbs settings: ``burn_in`` sweeps, then ``n_samples`` that are averaged."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=1.0)
    root: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 42
    tokens_per_shard: int = 1_500_000

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError(
                "burn_in cannot be negative, and at least one sample is needed"
            )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, the in-vocabulary token count ``n_known``, the corpus's
    ``train_tokens``, the log10 probability under add-one smoothed unigrams (``base_score``) and under the model
    (``score``), and the model's ``perplexity``. Results do not depend on how ``docs`` is partitioned.

    A null or empty text contains only the end token. A null ``held_out`` is treated as false, and duplicate
    rows each count in training. If the training set is empty, every probability is 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    rows = docs.select(doc_id(), held_out.alias("held_out"), text_or_empty())
    with StagingArea("language-model") as staging:
        blocks = _stage_messages(
            rows.mapInArrow(_encode_blocks, MESSAGE_SCHEMA), staging
        )
        n_blocks, n_tokens, n_train_tokens = sum_totals(blocks, 3)
        blocks = _renumber_blocks(blocks, staging)
        job = _Job(
            sampler, n_shards=max(1, math.ceil(n_tokens / sampler.tokens_per_shard))
        )

        words = _stage_messages(
            relay_messages(
                job.number_words,
                relay_messages(job.send_words, filter_by_kind(blocks, "words")),
            ),
            staging,
        )
        encoded_texts = (filter_by_kind(blocks, "tokens"), filter_by_kind(words, "ids"))
        pair_requests = relay_messages(
            job.send_pairs, partition_by_address(n_blocks, *encoded_texts)
        )
        pairs = _stage_messages(
            relay_messages(
                job.count_pairs, partition_by_address(job.n_shards, pair_requests)
            ),
            staging,
        )

        word_samples, pair_samples, root_samples = _run_sampler(
            job,
            filter_by_kind(words, "counts"),
            filter_by_kind(pairs, "dishes"),
            staging,
        )
        word_stats = relay_messages(
            job.answer_words, filter_by_kind(words, "askers"), word_samples
        )
        pair_stats = relay_messages(
            job.answer_pairs, filter_by_kind(pairs, "askers"), pair_samples
        )
        score_fn = partial(job.score_block, n_train_tokens, root_samples)
        scores = checkpoint(
            process_messages(
                score_fn,
                partition_by_address(n_blocks, *encoded_texts, word_stats, pair_stats),
                schema=SCORES_SCHEMA,
            )
        )
    return scores.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _RootTotals:
    """Root restaurant totals. ``weight`` sums the gamma draws that represent its tables' unnormalized weights."""

    n_words: int
    n_customers: int
    n_tables: int
    weight: float


@dataclass(frozen=True)
class _Sweep:
    pairs: DataFrame
    words: DataFrame
    root: _RootTotals
    staging: StagingArea


def _run_sampler(
    job: "_Job", word_counts: DataFrame, repeated_pairs: DataFrame, staging: StagingArea
) -> tuple[DataFrame, DataFrame, list[_RootTotals]]:
    """Initialize and run the Gibbs chain, and return the retained samples for the word shards, pair shards and root.

    Each sweep's staged messages are deleted as soon as no later step needs them.
    """
    sweeps: list[_Sweep] = []
    with StagingArea("gibbs-chain") as chain_staging:
        for sweep in range(1 + job.sampler.burn_in + job.sampler.n_samples):
            sweep_staging = chain_staging.enter_context(StagingArea("gibbs-sweep"))
            root, draws = (
                (sweeps[-1].root, [filter_by_kind(sweeps[-1].words, "draws")])
                if sweeps
                else (None, [])
            )
            pairs = _stage_messages(
                relay_messages(
                    partial(job.seat_contexts, sweep, root), repeated_pairs, *draws
                ),
                sweep_staging,
            )
            words = _stage_messages(
                relay_messages(
                    partial(job.seat_root, sweep, root),
                    word_counts,
                    filter_by_kind(pairs, "tallies"),
                ),
                sweep_staging,
            )
            sweeps.append(
                _Sweep(pairs, words, _RootTotals(*sum_totals(words, 4)), sweep_staging)
            )
            if len(sweeps) > job.sampler.n_samples:
                sweeps.pop(0).staging.close()
        sweep_samples = (
            filter_by_kind(s.words, "word sample").union(
                filter_by_kind(s.pairs, "pair sample")
            )
            for s in sweeps
        )
        samples = _stage_messages(reduce(DataFrame.union, sweep_samples), staging)
    return (
        filter_by_kind(samples, "word sample"),
        filter_by_kind(samples, "pair sample"),
        [sweep.root for sweep in sweeps],
    )


def _stage_messages(messages: DataFrame, staging: StagingArea) -> DataFrame:
    return staging.table(messages, partition_by=["kind"])


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as its distinct words plus one dictionary index per token."""
    for block, batch in enumerate(
        rebatch_by_text_size(batches, BLOCK_BYTES),
        TaskContext.get().partitionId() << 32,
    ):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        tokens = pa.array(
            (text.lower().split() + [END_TOKEN] for text in texts),
            pa.list_(pa.binary()),
            size=len(texts),
        )
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        lengths = tokens.value_lengths().to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            codes[np.repeat(~held_out, lengths)], minlength=len(encoded.dictionary)
        )
        yield pack(
            [
                (
                    "tokens",
                    0,
                    block,
                    (batch["doc_id"].to_pylist(), held_out, lengths, codes),
                ),
                (
                    "words",
                    0,
                    block,
                    (b" ".join(encoded.dictionary.to_pylist()), counts),
                ),
                (TOTALS_KIND, 0, block, (1, len(codes), counts.sum())),
            ]
        )


def _renumber_blocks(blocks: DataFrame, staging: StagingArea) -> DataFrame:
    """Replace task-generated block IDs with consecutive IDs from 0, and address each block's messages to itself."""
    senders = filter_by_kind(blocks, TOTALS_KIND).select(
        "sender", F.lit(1).alias("one")
    )
    id_mapping = running_total(senders, [], ["sender"], "one").select(
        "sender", "n_before"
    )
    renumbered = blocks.join(staging.lookup(id_mapping), "sender")
    return renumbered.selectExpr(
        "kind", "int(n_before) AS address", "n_before AS sender", "payload"
    )


@dataclass(frozen=True)
class _Job:
    """Message handlers for blocks and shards. A word's ID is ``index_in_shard * n_shards + shard``."""

    sampler: SamplerConfig
    n_shards: int

    def send_words(self, block: int, inbox: Inbox) -> Iterator[Message]:
        joined_words, counts = inbox["words"][block]
        words = np.array(joined_words.split(b" "), object)
        for shard, codes in group_indices_by_address(
            np.fromiter(map(zlib.crc32, words), np.int64) % self.n_shards
        ):
            yield "words", shard, block, (
                b" ".join(words[codes]),
                counts[codes],
                np.diff(codes, prepend=0),
            )

    def number_words(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        joined_words, counts, code_deltas = zip(*inbox["words"].values())
        word_indices = (
            pc.rank(pa.array(b" ".join(joined_words).split(b" ")), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
            - 1
        )
        totals = np.bincount(word_indices, np.concatenate(counts)).astype(np.int64)
        request_counts = _count_requests_by_block(inbox["words"], counts)
        yield "counts", shard, shard, (totals,)
        yield "askers", shard, shard, (*request_counts, word_indices, totals)
        for (block, block_word_indices), deltas in zip(
            _split_by_block(*request_counts, word_indices), code_deltas
        ):
            yield "ids", block, shard, (deltas, block_word_indices)

    def send_pairs(self, block: int, inbox: Inbox) -> Iterator[Message]:
        _, held_out, lengths, codes = inbox["tokens"][block]
        ids = self._word_ids(inbox)
        contexts, words, token_to_pair = _distinct_pairs(np.roll(codes, 1), codes)
        counts = np.bincount(
            token_to_pair[np.repeat(~held_out, lengths)], minlength=len(words)
        )
        for shard, pair_indices in group_indices_by_address(
            self._pair_shards(ids[contexts], ids[words])
        ):
            yield "pairs", shard, block, (
                ids[contexts[pair_indices]],
                ids[words[pair_indices]],
                counts[pair_indices],
            )

    def count_pairs(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        """Aggregate bigram counts, and emit the bigrams seen at least twice for sampling.

        A request's lookup index is the bigram's count if that is 0 or 1, else 2 plus its index among those emitted.
        """
        context_ids, word_ids, counts = concat_payloads(inbox["pairs"])
        ids, codes = np.unique(np.stack([context_ids, word_ids]), return_inverse=True)
        contexts, words, request_to_pair = _distinct_pairs(*codes)
        totals = np.bincount(request_to_pair, counts).astype(np.int64)
        is_repeated = totals > 1
        lookup_indices = np.where(is_repeated, 1 + np.cumsum(is_repeated), totals)[
            request_to_pair
        ]
        used_codes, codes = np.unique(
            np.stack([contexts[is_repeated], words[is_repeated]]), return_inverse=True
        )
        yield "dishes", shard, shard, (ids[used_codes], *codes, totals[is_repeated])
        request_counts = _count_requests_by_block(
            inbox["pairs"], [payload[0] for payload in inbox["pairs"].values()]
        )
        yield "askers", shard, shard, (
            *request_counts,
            lookup_indices,
            totals[is_repeated],
        )

    def seat_contexts(
        self, sweep: int, root: _RootTotals | None, shard: int, inbox: Inbox
    ) -> Iterator[Message]:
        """Resample a pair shard's table counts, and send each word's excess counts as context and as target."""
        ids, contexts, words, customers = inbox["dishes"][shard]
        prior = self.sampler.contexts
        if root is None or not len(ids):
            tables = prior.first_tables(customers)
        else:
            new_table_rates, weights = gather_responses(
                inbox["draws"], ids % self.n_shards
            )
            backoff_mass = (
                self.sampler.root.strength + self.sampler.root.discount * root.n_tables
            )
            parent_probs = (weights + backoff_mass / (root.n_words + 1)) / (
                root.weight * WEIGHT_UNIT + backoff_mass
            )
            tables = prior.draw_tables(
                customers,
                new_table_rates[contexts] * parent_probs[words],
                self._random(sweep, 0, shard),
            )
        excess_counts = customers - tables
        yield "pair sample", shard, sweep, (excess_counts,)
        context_excess, target_excess = (
            np.bincount(codes, excess_counts, len(ids)).astype(np.int64)
            for codes in (contexts, words)
        )
        for word_shard, indices in group_indices_by_address(ids % self.n_shards):
            yield "tallies", word_shard, shard, (
                ids[indices] // self.n_shards,
                context_excess[indices],
                target_excess[indices],
            )

    def seat_root(
        self, sweep: int, root: _RootTotals | None, shard: int, inbox: Inbox
    ) -> Iterator[Message]:
        """Resample a word shard's root table counts, and draw the auxiliary variables for the next context sweep."""
        (counts,) = inbox["counts"][shard]
        context_tables = counts.copy()
        customers = counts.copy()
        for word_indices, context_excess, target_excess in inbox["tallies"].values():
            context_tables[word_indices] -= context_excess
            customers[word_indices] -= target_excess
        prior = self.sampler.root
        rng = self._random(sweep, 1, shard)
        if root is None:
            tables = prior.first_tables(customers)
        else:
            # All shards must draw the same new-table rate for the root, so the seed excludes the shard.
            rate = prior.draw_openness(root.n_tables, self._random(sweep, 2)) / (
                root.n_words + 1
            )
            tables = prior.draw_tables(customers, rate, rng)
        weights = rng.standard_gamma(customers - prior.discount * tables).astype(
            np.float32
        )
        new_table_rates = self.sampler.contexts.draw_openness(
            context_tables, rng
        ).astype(np.float32)
        yield "word sample", shard, sweep, (
            counts - context_tables,
            counts - customers,
            tables,
        )
        total_weight = round(weights.sum(dtype=np.float64) / WEIGHT_UNIT)
        yield TOTALS_KIND, 0, shard, (
            np.count_nonzero(counts),
            customers.sum(),
            tables.sum(),
            total_weight,
        )
        for pair_shard, (word_indices, _, _) in inbox["tallies"].items():
            yield "draws", pair_shard, shard, (
                new_table_rates[word_indices],
                weights[word_indices],
            )

    def answer_words(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        *requests, counts = inbox["askers"][shard]
        stats = [
            counts,
            *(values for sample in inbox["word sample"].values() for values in sample),
        ]
        for block, word_indices in _split_by_block(*requests):
            yield "word facts", block, shard, tuple(
                values[word_indices] for values in stats
            )

    def answer_pairs(self, shard: int, inbox: Inbox) -> Iterator[Message]:
        *requests, counts = inbox["askers"][shard]
        samples = inbox["pair sample"].values()
        stats = [
            np.append([0, 1], counts),
            *(np.append([0, 0], excess_counts) for (excess_counts,) in samples),
        ]
        for block, lookup_indices in _split_by_block(*requests):
            yield "pair facts", block, shard, tuple(
                values[lookup_indices] for values in stats
            )

    def score_block(
        self,
        n_train_tokens: int,
        root_samples: list[_RootTotals],
        block: int,
        inbox: Inbox,
    ) -> pa.RecordBatch:
        doc_ids, held_out, lengths, codes = inbox["tokens"][block]
        ids = self._word_ids(inbox)
        contexts, words, token_to_pair = _distinct_pairs(np.roll(codes, 1), codes)
        counts, *word_stats = gather_responses(inbox["word facts"], ids % self.n_shards)
        customers, *pair_stats = gather_responses(
            inbox["pair facts"], self._pair_shards(ids[contexts], ids[words])
        )
        vocab_size = root_samples[0].n_words + 1

        prob_sums = np.zeros(len(words))
        for sample_index, (root, excess_counts) in enumerate(
            zip(root_samples, pair_stats)
        ):
            context_excess, target_excess, root_tables = word_stats[
                3 * sample_index : 3 * sample_index + 3
            ]
            restaurant_totals = root.n_customers, root.n_tables
            parent_probs = self.sampler.root.predict(
                counts - target_excess, root_tables, *restaurant_totals, 1 / vocab_size
            )
            restaurant_totals = counts[contexts], (counts - context_excess)[contexts]
            prob_sums += self.sampler.contexts.predict(
                customers,
                customers - excess_counts,
                *restaurant_totals,
                parent_probs[words],
            )

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(lengths) - lengths)

        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "held_out": held_out,
                "n_tokens": lengths,
                "n_known": sum_per_document(np.minimum(counts, 1)[codes]),
                "base_score": sum_per_document(
                    np.log10((counts + 1) / (n_train_tokens + vocab_size))[codes]
                ),
                "score": sum_per_document(
                    np.log10(prob_sums / len(root_samples))[token_to_pair]
                ),
            }
        )

    def _word_ids(self, inbox: Inbox) -> np.ndarray:
        """Return the global ID of each word in a block's dictionary."""
        ids = np.empty(
            sum(len(word_indices) for _, word_indices in inbox["ids"].values()),
            np.int64,
        )
        for shard, (code_deltas, word_indices) in inbox["ids"].items():
            ids[np.cumsum(code_deltas)] = word_indices * self.n_shards + shard
        return ids

    def _pair_shards(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return (
            mix_bits(mix_bits(context_ids.view(np.uint64)) + word_ids.view(np.uint64))
            % self.n_shards
        ).astype(np.int64)

    def _random(self, *step: int) -> np.random.Generator:
        """Return a separately seeded generator for each step, so task retries are deterministic."""
        return np.random.default_rng([self.sampler.seed, *step])


def _distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pairs of 31-bit codes, returning their first elements, second elements and inverse indices."""
    keys, inverse = np.unique(firsts << 32 | seconds, return_inverse=True)
    return keys >> 32, keys % 2**32, inverse


def _count_requests_by_block(
    payloads_by_block: dict[int, tuple], requests: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the blocks that sent requests to a shard, and the number of requests from each."""
    return np.array(list(payloads_by_block)), np.array(
        [len(block_requests) for block_requests in requests]
    )


def _split_by_block(
    blocks: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(blocks.tolist(), np.split(values, np.cumsum(lengths)))
