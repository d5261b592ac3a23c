"""Operations for preparing language-model training text: de-duplication, filtering, cleaning, tokenising, search."""
