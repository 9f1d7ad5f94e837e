"""Operations for preparing language-model training text: deduplication, tokens, search and filters."""
