"""The review sheet that analysts use to flag which care sources count as treatment."""
