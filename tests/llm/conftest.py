import base64
import os

import pytest
import tiktoken

from quoteloom.llm.vocabulary import DEFAULT_RANK_FILE, SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library_encoding():
    """Build a reference tiktoken encoding from the same rank file as `vocabulary`."""
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
