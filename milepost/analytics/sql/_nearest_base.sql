-- Which of the positions in bases is nearest to metre; the first on a tie.
list_position([abs(base - metre) FOR base IN bases], list_min([abs(base - metre) FOR base IN bases]))
