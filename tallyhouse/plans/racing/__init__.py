"""Motor racing results: poles, wins and best finishes."""
