from wordtide.cli import main

raise SystemExit(main())
