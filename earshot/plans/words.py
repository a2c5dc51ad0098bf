"""Jobs that build text corpora, train word vectors on them and query word vectors.

``files`` are corpus files with one sentence per line. If omitted, each track's text is treated as one sentence.
``vectors_dir`` points to vectors saved by a training job, to be used instead of the ``word_vectors`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, translate, when

from earshot.functions.draws import SEED
from earshot.functions.text import PROSE_COLUMNS, one_line, page_words, terms
from earshot.operators import corpus
from earshot.operators.meaning import (
    QUESTION_COLUMNS,
    find_closest_words,
    get_first_valid_guess,
    get_known_words,
    with_analogy_guesses,
)
from earshot.operators.projection import fit_pca_plane
from earshot.operators.segmentation import segment
from earshot.operators.skipgram import train_vectors
from earshot.scratch import materialize, materialize_with_aggregates
from earshot.session import run_concurrently, spread
from earshot.sources.epochs import get_progress_path
from earshot.sources.inputs import load_input_sentences, load_input_vectors
from earshot.sources.lines import LINE_KEY, keep_first_valid_lines, load_input_lines
from earshot.sources.models import load_model, save_model
from earshot.sources.output import Output
from earshot.sources.tables import read_table
from earshot.sources.text_formats import (
    SEGMENT_DELIMITER,
    parse_analogies,
    parse_catalogue,
)


def text_corpus_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalogue_files: str | None = None,
) -> DataFrame:
    """Write the text of the stored and crawled tracks as a corpus with one track per line."""
    stored = read_table(spark, data_dir, "tracks")
    crawled = keep_first_valid_lines(
        parse_catalogue(
            load_input_lines(spark, data_dir, "catalogue", catalogue_files)
        ),
        ["id"],
    )
    line = concat_ws(" ", *map(one_line, PROSE_COLUMNS)).alias("corpus_line")
    combined = stored.select(lit("stored").alias("origin"), "id", line).unionByName(
        crawled.select(lit("crawled").alias("origin"), "id", line)
    )
    lines = materialize(combined)
    Output(spark, out_dir).lines("text_corpus", lines, "corpus_line")
    return lines


def page_corpus_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the general-language corpus by writing each HTML page as a line of lowercase tokens."""
    pages = spread(read_table(spark, data_dir, "pages")).select(
        "page_id", page_words("html").alias("tokens")
    )
    lines, n_pages = materialize_with_aggregates(
        pages.selectExpr(
            "page_id",
            "lower(concat_ws(' ', tokens)) as corpus_line",
            "bigint(size(tokens)) as n_tokens",
        ),
        "count(*)",
    )
    output = Output(spark, out_dir)
    output.lines("page_corpus", lines, "corpus_line")
    output.report("page_corpus_size", n_pages=n_pages)
    return lines


def text_segmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Segment the titles, tags and intros of ``unspaced_tracks`` and write 'id ， words' files for each field.

    The lexicon is built from other sources: the word vector vocabulary, plus word counts from the corpus ``files``
    if given, otherwise from the same three columns of ``tracks``.
    """
    fields = {"title": "track_title", "tags": "track_tags", "intro": "track_intro"}
    text_cols = [
        translate(column, SEGMENT_DELIMITER, " ").alias(name)
        for name, column in fields.items()
    ]
    texts = (
        read_table(spark, data_dir, "unspaced_tracks")
        .select("id", *text_cols)
        .unpivot("id", None, "field", "text")
    )
    if files:
        sentences = load_input_sentences(spark, data_dir, files)
    else:
        sentences = read_table(spark, data_dir, "tracks").select(
            terms(concat_ws(" ", *text_cols)).alias("tokens")
        )
    word_counts = corpus.word_counts(sentences, 1)
    lexicon = word_counts.union(
        load_input_vectors(spark, data_dir, vectors_dir).selectExpr("token", "1L")
    )
    segmented = materialize(segment(texts, "text", lexicon))
    output = Output(spark, out_dir)
    line = concat_ws(" ", "id", lit(SEGMENT_DELIMITER), "words")
    writes = [
        partial(
            output.lines,
            f"segmented_{name}",
            segmented.filter(f"field = '{name}'"),
            line,
        )
        for name in fields
    ]
    run_concurrently(spark, *writes)
    return segmented


def corpus_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    min_count: int = 5,
) -> DataFrame:
    """Build an indexed vocabulary of the frequent words and write it as 'token count' lines in index order."""
    vocab = corpus.vocabulary(load_input_sentences(spark, data_dir, files), min_count)
    Output(spark, out_dir).lines(
        "vocabulary", vocab.orderBy("token_index"), concat_ws(" ", "token", "n")
    )
    return vocab


def frequent_word_subsample(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    threshold: float = 0.001,
    seed: int = SEED,
) -> DataFrame:
    """Randomly subsample occurrences of very frequent words and drop rare words."""
    sentences = load_input_sentences(spark, data_dir, files)
    return corpus.subsample(sentences, corpus.vocabulary(sentences), threshold, seed)


def skipgram_pairs(
    spark: SparkSession, data_dir: str, files: str | None = None, window: int = 5
) -> DataFrame:
    """Count word co-occurrences within a context window, as positive examples for skip-gram training."""
    sentences = load_input_sentences(spark, data_dir, files)
    return corpus.count_cooccurrences(
        corpus.word_occurrences(sentences, corpus.vocabulary(sentences)),
        "token",
        window,
    )


def skipgram_negatives(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    window: int = 5,
    count: int = 25,
    seed: int = SEED,
) -> DataFrame:
    """Sample negative examples for each skip-gram pair from the smoothed unigram distribution."""
    sentences = load_input_sentences(spark, data_dir, files)
    vocab = corpus.vocabulary(sentences)
    pairs = corpus.count_cooccurrences(
        corpus.word_occurrences(sentences, vocab), "token_index", window
    )
    return corpus.with_negative_samples(pairs, vocab, count, seed).toDF(
        "centre_index", "context_index", "negatives"
    )


def learn_word_model(
    output: Output,
    sentences: DataFrame,
    size: int = 400,
    window: int = 5,
    passes: int = 15,
    min_count: int = 5,
    seed: int = SEED,
    progress_dir: str | None = None,
) -> DataFrame:
    """Train word vectors on the sentences, save them as ``word_model`` and return the reloaded vectors."""
    params = {"size": size, "window": window, "passes": passes, "seed": seed}
    vectors = train_vectors(
        sentences,
        corpus.vocabulary(sentences, min_count),
        **params,
        progress_dir=progress_dir,
    )
    save_model(output.path("word_model"), vectors, {**params, "min_count": min_count})
    return load_model(output.spark, output.path("word_model"))[0]


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: str | None = None,
    size: int = 400,
    window: int = 5,
    passes: int = 15,
    min_count: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train skip-gram word vectors and save them as ``word_model`` and as 'token v1 v2 ...' text.

    Training is checkpointed every five passes and resumes if rerun with the same ``out_dir``, text and settings.
    """
    sentences = load_input_sentences(spark, data_dir, files)
    output = Output(spark, out_dir)
    progress_dir = get_progress_path(out_dir, "word_model")
    vectors = learn_word_model(
        output, sentences, size, window, passes, min_count, seed, progress_dir
    )
    output.lines(
        "word_vector_files",
        spread(vectors),
        expr("concat_ws(' ', token, cast(vec as array<string>))"),
    )
    return vectors


def nearest_words(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    words: Sequence[str] | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Find each word's nearest neighbours in the embedding space, including the word itself."""
    return find_closest_words(
        load_input_vectors(spark, data_dir, vectors_dir), k, words
    )


def catalogue_word_map(
    spark: SparkSession,
    data_dir: str,
    size: int = 400,
    min_count: int = 5,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Project the catalogue's in-vocabulary words to 2D with PCA and return them with their occurrence counts."""
    word_counts = corpus.word_counts(load_input_sentences(spark, data_dir), min_count)
    vectors = materialize(
        word_counts.join(
            get_known_words(load_input_vectors(spark, data_dir, vectors_dir)), "token"
        )
    )
    return fit_pca_plane(vectors, "vec", size).project(vectors, "vec")


def analogy_answers(
    spark: SparkSession,
    data_dir: str,
    question_files: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Answer a batch of 'a is to b as c is to ?' analogies, returning 'unknown' if a word is out of vocabulary."""
    questions = parse_analogies(
        load_input_lines(spark, data_dir, "analogies", question_files)
    ).filter("is_good")
    predictions = with_analogy_guesses(
        questions, load_input_vectors(spark, data_dir, vectors_dir)
    )
    return predictions.select(
        *LINE_KEY,
        *QUESTION_COLUMNS,
        coalesce(get_first_valid_guess(), lit("unknown")).alias("answer"),
    )


def analogy_accuracy(
    spark: SparkSession,
    data_dir: str,
    question_files: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Evaluate the accuracy of word vectors on analogies. Lines without four in-vocabulary words are skipped."""
    lines = parse_analogies(
        load_input_lines(spark, data_dir, "analogies", question_files)
    )
    vectors = load_input_vectors(spark, data_dir, vectors_dir)
    vocab = get_known_words(vectors).selectExpr("token as word_d", "true as is_known")
    is_answerable = expr("is_known and guesses is not null")
    expected = col("word_d")
    is_correct = when(
        is_answerable, get_first_valid_guess(allowed=expected).eqNullSafe(expected)
    )
    evaluated = (
        with_analogy_guesses(lines, vectors)
        .join(vocab, "word_d", "left")
        .select(is_correct.alias("is_correct"))
    )
    return evaluated.selectExpr(
        "count(is_correct) as n_questions",
        "count_if(is_correct is null) as n_skipped",
        "count_if(is_correct) as n_correct",
        "avg(double(is_correct)) as accuracy",
    )
