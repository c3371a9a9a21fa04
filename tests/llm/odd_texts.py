"""Texts made up for these tests: empty, odd and very long ones."""

ODD = [
    None, "", " ", "\n\n", "a", "it's we'll I'D don't", "a  b   c \n\n d\t\te ", " lead", "x   y  z", "\x1c a\x1f\x1c b",
    "naïve Žluťoučký 日本語 テスト 🎉🎉 é", "<|endoftext|> and <|endoftext|>", "1234567890 " * 30, "tail  ", "!?…--- ''' 'll 'llama",
    "word's " * 3000, "y" * 5000, ("ab'll  \n c " * 700).strip(), " " * 3000 + "x", "same words here " * 4000,
]
