"""Inputs shared by the tests."""

#: Made-up texts with odd forms: null, empty, blank, repeated, marks of special tokens, rare white space.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a", "  two  spaces ", "it's we'll <|endoftext|> end", "tab\t\tnew \n line", "Äé ß 日本 123 €$!", "x y z\x1c\x85", "aaaa " * 50, "İΣς é"]
