from wordtide.llm.cli import main

main()
