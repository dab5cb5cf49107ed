SELECT * FROM batch_assignees
