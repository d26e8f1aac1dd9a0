{{session_history}}
