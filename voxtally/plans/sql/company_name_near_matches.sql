SELECT name_a, name_b, distance, responses_a, responses_b FROM near_pairs
