"""Standard corpus table definitions and helpers for training models on their labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from fitloom.llm.quality import QualityModel
from fitloom.llm.toxicity import ToxicityModel, ToxicityParams
from fitloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
URL_LABELS = Table("url_labels", "url string, blocked int")
URL_RULES = Table("url_rules", "verdict string, host string, path string")

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose toxicity labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model with ``docs`` as the raw corpus and those labeled high quality as the trusted target."""
    return QualityModel.fit_to_ids(
        docs, LABELS.read(docs.sparkSession, data_dir).filter("quality = 1")
    )


def train_toxicity_model(
    docs: DataFrame, data_dir: str, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Train a toxicity model on the labeled ``docs``, excluding the holdout set."""
    return ToxicityModel.fit(
        docs,
        LABELS.read(docs.sparkSession, data_dir).filter(~is_held_out()),
        params=params,
    )
