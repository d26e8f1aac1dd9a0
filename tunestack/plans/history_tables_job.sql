{{user_history}}
