SELECT DISTINCT selection_id, user_id, answer, selected_at, received_at,
       timezone('UTC', selected_at)::DATE AS day
FROM selections
WHERE user_id IS NOT NULL AND answer IN ('type', 'field', 'recommend', 'random')
