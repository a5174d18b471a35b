SELECT request_id, suggestions, best_probability FROM request_answers
