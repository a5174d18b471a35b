"""Key columns shared by the tables in this library."""

TRIGRAM_KEYS = ("w1", "w2", "w3")
CONTEXT_KEYS = ("w1", "w2")
LAST_BIGRAM_KEYS = ("w2", "w3")
BIGRAM_KEYS = ("left_word", "right_word")
