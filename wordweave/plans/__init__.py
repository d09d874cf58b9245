"""Jobs: the text chain, index, clustering and change-log compositions over tables."""
