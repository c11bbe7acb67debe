import random
from itertools import product

from tokenizers import Tokenizer, models, pre_tokenizers

from delaylab.llm.corpus import read_table, get_tokenizer_path
from delaylab.llm.queries import PIECE_VOCABULARY_FILE, word_piece_counts
from delaylab.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces
from tests.llm.support import EDGE_CASE_ROWS, add_colliding_columns, make_documents
from tests.support import assert_rows_equal, collect_rows


def reference_wordpiece_count(word, pieces, prefix=""):
    if not word:
        return 0
    end = next(
        (end for end in range(len(word), 0, -1) if prefix + word[:end] in pieces), None
    )
    suffix_count = end and reference_wordpiece_count(word[end:], pieces, "##")
    return None if suffix_count is None else 1 + suffix_count


def reference_token_counts(rows, pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for doc_id, text in rows:
        encoded = tokenizer.encode(text or "")
        yield doc_id, len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)


def test_automaton_matches_greedy_reference_on_random_vocabularies():
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abc", repeat=length)
    ]
    for seed in range(60):
        rng = random.Random(seed)
        pieces = {
            prefix + word
            for prefix in ("", "##")
            for word in words[:120]
            if rng.random() < 0.8 / len(word)
        }
        automaton = WordPieceAutomaton(pieces)
        assert [automaton.count(word) for word in words] == [
            reference_wordpiece_count(word, pieces) for word in words
        ]


def test_handles_very_long_words():
    automaton = WordPieceAutomaton(["a", "##a", "##" + "a" * 2000 + "b"])
    assert automaton.count("a" * 300_000) == 300_000


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n\n#\n", encoding="utf-8")
    automaton = WordPieceAutomaton(read_word_pieces(f"{tmp_path}/vocab.txt"))
    assert [automaton.count(word) for word in ("unable", "able", "#")] == [2, None, 1]


def test_job_counts_match_tokenizers_library(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    pieces = read_word_pieces(get_tokenizer_path(PIECE_VOCABULARY_FILE))
    assert_rows_equal(
        word_piece_counts(spark, small_dir), list(reference_token_counts(rows, pieces))
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, "##s it's 5$…«ok»　中文\x1c\U000e0041")]
    pieces = read_word_pieces(get_tokenizer_path(PIECE_VOCABULARY_FILE))
    assert_rows_equal(
        count_tokens(
            add_colliding_columns(make_documents(spark, rows)),
            WordPieceAutomaton(pieces),
        ),
        list(reference_token_counts(rows, pieces)),
    )
