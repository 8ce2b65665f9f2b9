"""Models trained on the text corpus and the citation graph."""
