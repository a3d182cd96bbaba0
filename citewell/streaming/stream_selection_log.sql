SELECT selection_id, user_id, answer, selected_at, day FROM @valid_presses
