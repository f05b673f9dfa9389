"""Operations on text corpora: search, licences, quality, tokens, URLs, copies, packing, pages, privacy."""
