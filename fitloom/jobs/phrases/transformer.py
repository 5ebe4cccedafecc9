"""Single-head transformer decoder jobs: per-layer outputs, scoring, generation and training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    posexplode,
    posexplode_outer,
    size,
)

from fitloom.functions.columns import nested_literal
from fitloom.functions.vectors import (
    cross_entropy,
    one_hot,
    add_positional_encoding,
    soft_cross_entropy,
)
from fitloom.jobs.phrases import sequences
from fitloom.operators.neural.decoder import Decoder
from fitloom.operators.neural.tokens import END, Vocabulary, concat_with_eos
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.weights import build_tensors_table

MAX_CONTEXT_LENGTH = 6
EMBEDDING_DIM = 2


def position_encoded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each prompt token's pretrained embedding and add its positional encoding."""
    decoder, vocab = _load_decoder(spark, data_dir)
    embedding_matrix = decoder.tensors["embed"]
    tokens_df = sequences.read_encoded_prompts(spark, data_dir, vocab).select(
        "phrase_id", posexplode_outer("prompt")
    )
    return (
        tokens_df.toDF("phrase_id", "position", "token_id")
        .withColumn(
            "embedding",
            get(nested_literal(embedding_matrix, "array<array<double>>"), "token_id"),
        )
        .withColumn(
            "encoding",
            add_positional_encoding("embedding", "position", embedding_matrix.shape[1]),
        )
    )


def masked_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute causal self-attention over each full prompt with the pretrained decoder."""
    decoder, vocab = _load_decoder(spark, data_dir)
    return _explode_attention(
        sequences.read_encoded_prompts(spark, data_dir, vocab),
        decoder.attention("prompt"),
        "self_weight",
    )


def cross_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unmasked cross-attention from each answer token to all tokens of its prompt."""
    decoder, vocab = _load_decoder(spark, data_dir)
    return _explode_attention(
        sequences.read_prompt_answer_pairs(spark, data_dir, vocab),
        decoder.attention("answer", "prompt"),
        "top_weight",
    )


def decoder_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained decoder's logits and cross-entropy loss for the first answer token after each prompt."""
    decoder, vocab = _load_decoder(spark, data_dir)
    logits = decoder.next_logits(concat_with_eos("prompt")).alias("logits")
    scored_df = sequences.read_prompt_answer_pairs(spark, data_dir, vocab).select(
        "phrase_id", get("answer", 0).alias("next_id"), logits
    )
    return scored_df.withColumn("loss", cross_entropy("logits", "next_id"))


def decoder_one_hot_loss(
    spark: SparkSession, data_dir: str, smoothing: float = 0.1
) -> DataFrame:
    """Score ``decoder_logits`` against the one-hot encoded first answer token, with and without label smoothing."""
    vocab_size = len(_load_decoder(spark, data_dir)[1].tokens)
    losses = {
        name: soft_cross_entropy(
            "logits", one_hot("next_id", vocab_size, label_smoothing)
        )
        for name, label_smoothing in (("loss", 0.0), ("smoothed_loss", smoothing))
    }
    return decoder_logits(spark, data_dir).withColumns(losses).drop("logits")


def decoder_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-token cross-entropy of each prompt-answer pair under the pretrained decoder."""
    decoder, vocab = _load_decoder(spark, data_dir)
    scored_df = sequences.read_prompt_answer_pairs(spark, data_dir, vocab).withColumn(
        "score", decoder.score("sequence")
    )
    return scored_df.select("phrase_id", "score.*")


def greedy_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reply to each prompt by greedy decoding with the pretrained decoder."""
    decoder, vocab = _load_decoder(spark, data_dir)
    return (
        sequences.read_encoded_prompts(spark, data_dir, vocab)
        .withColumn("ids", _generate_reply_ids(decoder))
        .select(
            "phrase_id",
            vocab.decode("ids").alias("reply"),
            size("ids").alias("n_tokens"),
            (element_at("ids", -1) == END).alias("finished"),
        )
    )


def decoder_answer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    epochs: int = 30,
    batches: int = 3,
) -> DataFrame:
    """Train a decoder with 2-dimensional embeddings from scratch on prompt-answer pairs, then decode replies greedily.

    Writes ``untrained_replies``, ``replies`` and the trained ``weights``, whose row names are the vocabulary tokens.
    """
    _, vocab = _load_decoder(spark, data_dir)
    phrases_df = sequences.read_prompt_answer_pairs(spark, data_dir, vocab)
    untrained = Decoder.random(len(vocab.tokens), EMBEDDING_DIM)
    trained = untrained.fit(phrases_df, "sequence", rate, epochs, batches)
    replies_df = phrases_df.withColumns(
        {"score": trained.score("sequence"), "ids": _generate_reply_ids(trained)}
    )
    untrained_replies_df = phrases_df.withColumn("ids", _generate_reply_ids(untrained))
    reply = vocab.decode("ids").alias("reply")
    row_names = dict.fromkeys(("embed", "output", "bias"), vocab.tokens)
    return OutputFolder(spark, output_dir).write_all(
        untrained_replies=untrained_replies_df.select("phrase_id", reply),
        replies=replies_df.select("phrase_id", "score.targets", "score.loss", reply),
        weights=build_tensors_table(spark, "decoder", trained.tensors, row_names),
    )["replies"]


def _load_decoder(spark: SparkSession, data_dir: str) -> tuple[Decoder, Vocabulary]:
    tensors, vocab = sequences.load_pretrained_model(spark, data_dir, "decoder")
    return Decoder(tensors), vocab


def _generate_reply_ids(decoder: Decoder) -> Column:
    return decoder.generate(concat_with_eos("prompt"), MAX_CONTEXT_LENGTH)


def _explode_attention(
    phrases_df: DataFrame, attention: Column, weight_alias: str
) -> DataFrame:
    tokens_df = phrases_df.select(
        "phrase_id", posexplode(attention).alias("position", "token")
    )
    return tokens_df.select(
        "phrase_id",
        "position",
        col("token.weight").alias(weight_alias),
        "token.attention",
    )
