SELECT selection_id, user_id, answer FROM @valid_presses
