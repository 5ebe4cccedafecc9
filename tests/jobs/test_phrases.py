import re

import numpy as np
import pandas as pd
from pytest import approx

from fitloom.jobs.phrases import sequences, sql, transformer
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.weights import read_tensors
from tests import brute_force
from tests.helpers import to_pandas, run_sql


def read_encoded_phrases(folder: str, tokens: list[str]) -> pd.DataFrame:
    def encode(text):
        return [
            tokens.index(token) if token in tokens else 1
            for token in re.findall(r"[^ \t\r\n]+", text or "")
        ]

    return (
        pd.read_parquet(f"{folder}/phrases.parquet").set_index("phrase_id").map(encode)
    )


def generate_greedy_reply(tensors: dict, tokens: list[str], prompt: list[int]) -> str:
    context, reply = [*prompt, 0], []
    while not reply or (reply[-1] != 0 and len(context) <= 6):
        reply.append(int(brute_force.compute_decoder_logits(tensors, context).argmax()))
        context.append(reply[-1])
    return " ".join(tokens[token_id] for token_id in reply)


def entropy(ids: pd.Series) -> float:
    probabilities = ids.value_counts(normalize=True)
    return -(probabilities * np.log(probabilities)).sum()


def test_greedy_replies_and_logits(spark, odd_dir):
    tensors, vocabulary = sequences.load_pretrained_model(spark, odd_dir, "decoder")
    phrases = read_encoded_phrases(odd_dir, vocabulary.tokens)
    generated = transformer.greedy_generate(spark, odd_dir).collect()
    assert all(
        (r.n_tokens, r.finished) == (len(r.reply.split(" ")), r.reply.endswith("<EOS>"))
        for r in generated
    )
    replies = {row.phrase_id: row.reply for row in generated}
    prompts = phrases.prompt[phrases.prompt.map(bool)]
    assert replies == {
        phrase_id: generate_greedy_reply(tensors, vocabulary.tokens, prompt)
        for phrase_id, prompt in prompts.items()
    }
    for row in transformer.decoder_logits(spark, odd_dir).collect()[::20]:
        logits = brute_force.compute_decoder_logits(
            tensors, [*prompts[row.phrase_id], 0]
        )
        assert row.logits == approx(logits)
        assert row.loss == approx(
            np.log(np.exp(logits).sum()) - logits[phrases.answer[row.phrase_id][0]]
        )


def test_trained_decoder_beats_unigram_baseline_and_is_saved(spark, data_dir, tmp_path):
    result = to_pandas(
        transformer.decoder_answer_job(spark, data_dir, tmp_path)
    ).set_index("phrase_id")
    targets = run_sql(data_dir, sql.NEXT_TOKEN_PAIRS)["next_id"].to_pandas()
    assert np.average(result.loss, weights=result.targets) < 0.85 * entropy(targets)

    tensors, names = read_tensors(
        OutputFolder(spark, tmp_path).read("weights"), "decoder"
    )
    phrases = read_encoded_phrases(data_dir, names["embed"]).loc[result.index]
    assert (
        result.groupby(
            [phrases.prompt.map(tuple), phrases.answer.map(tuple)]
        ).loss.nunique()
        == 1
    ).all()
    for phrase_id, prompt, answer in phrases[::50].itertuples():
        ids = [*prompt, 0, *answer, 0]
        assert result.loss[phrase_id] == approx(
            brute_force.compute_sequence_loss(tensors, ids) / (len(ids) - 1)
        )
        assert result.reply[phrase_id] == generate_greedy_reply(
            tensors, names["embed"], prompt
        )
